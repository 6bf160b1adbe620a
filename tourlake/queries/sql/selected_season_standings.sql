SELECT org_id, player_id,
    row_number() OVER (
        PARTITION BY org_id ORDER BY avg_finish, wins DESC, top_10s DESC, player_name, player_id)::INTEGER AS place,
    * EXCLUDE (org_id, player_id)
FROM $WITH(player_totals, player_results=selected_season_results)

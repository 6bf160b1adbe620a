SELECT row_number() OVER (ORDER BY wins DESC, top_10s DESC, player_name, org_id, player_id)::INTEGER AS place,
    * EXCLUDE (season_year, latest_event_date)
FROM player_season_summary
WHERE season_year = '2026'
QUALIFY place <= 15

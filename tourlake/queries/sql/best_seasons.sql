SELECT org_id,
    row_number() OVER (
        PARTITION BY org_id ORDER BY wins DESC, top_10s DESC, player_name, season_year DESC, player_id
    )::INTEGER AS place,
    season_year, player_id, player_name, events_played, wins, top_10s
FROM player_season_summary
QUALIFY place <= 6

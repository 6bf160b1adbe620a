SELECT org_id, row_number() OVER (PARTITION BY org_id ORDER BY player_name, place)::INTEGER AS place,
    player_id, player_name, seasons, events_played, wins, top_10s
FROM career_standings

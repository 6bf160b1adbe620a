SELECT org_id, season_year, player_id,
    first(player_name ORDER BY event_end_date DESC, tournament_id, player_name) AS player_name,
    count(*) AS events_played,
    count(CASE WHEN finish_rank = 1 THEN 1 END) AS wins,
    count(CASE WHEN finish_rank <= 10 THEN 1 END) AS top_10s,
    count(CASE WHEN finish_position = 'CUT' THEN 1 END) AS cuts,
    max(event_end_date) AS latest_event_date
FROM player_results
GROUP BY ALL

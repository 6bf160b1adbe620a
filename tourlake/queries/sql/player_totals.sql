SELECT org_id, player_id,
    first(player_name ORDER BY event_end_date DESC, tournament_id, player_name) AS player_name,
    count(DISTINCT season_year)::INTEGER AS seasons_played,
    count(*) AS events_played,
    count(CASE WHEN finish_rank = 1 THEN 1 END) AS wins,
    count(CASE WHEN finish_rank <= 10 THEN 1 END) AS top_10s,
    count(CASE WHEN finish_position = 'CUT' THEN 1 END) AS cuts,
    100 * top_10s / events_played AS top_10_rate,
    min(finish_rank) AS best_finish,
    sum(finish_rank)::BIGINT / count(finish_rank) AS avg_finish
FROM player_results
GROUP BY org_id, player_id

SELECT
    row_number() OVER (
        ORDER BY event_end_date DESC, org_id, season_year, tournament_id, player_id, player_name, score_to_par
    )::INTEGER AS place,
    org_id, season_year, tournament_id, event_end_date, tournament_name, player_id, player_name, score_to_par
FROM player_results
WHERE finish_rank = 1
QUALIFY place <= 10

SELECT org_id,
    row_number() OVER (
        PARTITION BY org_id
        ORDER BY score_to_par, event_end_date DESC, tournament_name, player_name, season_year, tournament_id, player_id
    )::INTEGER AS place,
    season_year, tournament_id, tournament_name, event_end_date, player_id, player_name, score_to_par
FROM player_results
WHERE finish_rank = 1 AND score_to_par IS NOT NULL
QUALIFY place <= 6

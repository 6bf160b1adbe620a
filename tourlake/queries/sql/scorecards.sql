SELECT org_id, season_year, tournament_id, player_id, count(*) AS rounds_logged, sum(strokes)::BIGINT AS total_strokes,
    string_agg(
        concat(round_no, ':', strokes, ':', score_to_par, ':', course_name), '|'
        ORDER BY round_no, strokes, score_to_par, course_name) AS round_detail
FROM round_results
GROUP BY ALL

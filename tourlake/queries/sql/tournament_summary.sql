WITH fields AS (
    SELECT org_id, season_year, tournament_id, min(tournament_name) AS tournament_name,
        max(event_end_date) AS event_end_date, count(*) AS field_size,
        count(CASE finish_position WHEN 'CUT' THEN 1 END) AS missed_cut,
        count(CASE player_status WHEN 'complete' THEN 1 END) AS made_cut,
        min(CASE finish_rank WHEN 1 THEN player_name END) AS winner,
        count(CASE finish_rank WHEN 1 THEN 1 END) AS winner_count,
        min(CASE finish_rank WHEN 1 THEN score_to_par END) AS winning_score
    FROM player_results GROUP BY ALL
), sides AS (
    SELECT org_id, season_year, tournament_id, count(*) AS teams FROM team_results GROUP BY ALL
)
SELECT fields.*, purse, winners_share, fedex_points, format, cut_score, course_count, course_name,
    coalesce(teams, 0) AS team_rows
FROM fields
LEFT JOIN event_metadata USING (org_id, season_year, tournament_id)
LEFT JOIN event_courses USING (org_id, season_year, tournament_id)
LEFT JOIN sides USING (org_id, season_year, tournament_id)

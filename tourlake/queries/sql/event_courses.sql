SELECT org_id, season_year, tournament_id, count(DISTINCT course_name) AS course_count, min(course_name) AS course_name
FROM round_results
GROUP BY ALL

SELECT row_number() OVER (ORDER BY avg_to_par DESC NULLS FIRST, course_name)::INTEGER AS place, *
FROM (
    SELECT course_name, count(DISTINCT (org_id, season_year, tournament_id)) AS events, count(*) AS rounds_logged,
        $MEAN3(score_to_par) AS avg_to_par, $MEAN2(strokes) AS avg_strokes, min(strokes) AS low_round
    FROM round_results GROUP BY ALL
)
WHERE rounds_logged >= 50

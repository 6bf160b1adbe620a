SELECT round_no, count(*) AS rounds_logged, $MEAN2(strokes) AS avg_strokes, $MEAN3(score_to_par) AS avg_to_par
FROM round_results
WHERE round_no IN (1, 2, 3, 4)
GROUP BY ALL

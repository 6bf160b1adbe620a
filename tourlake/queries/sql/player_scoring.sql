SELECT org_id, player_id, count(*) AS rounds_logged, $MEAN2(strokes) AS scoring_avg,
    $MEAN2(score_to_par) AS avg_to_par, min(strokes) AS best_round
FROM round_results
GROUP BY ALL

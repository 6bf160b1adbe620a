SELECT score_to_par, count(*) AS rounds_logged, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM round_results
WHERE abs(score_to_par) <= 12
GROUP BY score_to_par

WITH scoring AS (
    SELECT org_id, season_year, player_id, count(*) AS rounds_logged, $MEAN2(strokes) AS scoring_avg,
        $MEAN2(score_to_par) AS avg_to_par, min(strokes) AS best_round
    FROM round_results GROUP BY ALL
), finishes AS (
    SELECT [org_id, season_year, player_id] AS whose, min(finish_rank) AS best_finish FROM player_results GROUP BY ALL
)
SELECT org_id, season_year, player_id,
    row_number() OVER (
        PARTITION BY org_id, season_year ORDER BY wins DESC, top_10s DESC, events_played DESC, player_name, player_id
    )::INTEGER AS place,
    player_name, events_played, wins, top_10s, cuts, latest_event_date, best_finish,
    rounds_logged, scoring_avg, avg_to_par, best_round
FROM player_season_summary
LEFT JOIN scoring USING (org_id, season_year, player_id)
JOIN finishes ON whose IS NOT DISTINCT FROM [org_id, season_year, player_id]

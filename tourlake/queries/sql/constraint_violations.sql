SELECT check_name, s.violations AS stored, b.violations AS backfilled
FROM constraint_counts s
JOIN $WITH(constraint_counts,
    raw_results=backfilled_raw_results, result_checkpoints=backfilled_result_checkpoints,
    raw_league_events=backfilled_raw_league_events, league_checkpoints=backfilled_league_checkpoints
) b USING (check_name)

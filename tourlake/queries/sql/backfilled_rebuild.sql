SELECT * FROM $WITH(rebuild_analytics,
    raw_results=backfilled_raw_results, result_checkpoints=backfilled_result_checkpoints,
    raw_league_events=backfilled_raw_league_events, league_checkpoints=backfilled_league_checkpoints)

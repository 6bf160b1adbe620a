WITH rebuilt AS (
    SELECT * FROM $WITH(rebuild_analytics,
        raw_results=backfilled_raw_results, result_checkpoints=quarantined_result_checkpoints,
        raw_league_events=backfilled_raw_league_events, league_checkpoints=quarantined_league_checkpoints)
)
SELECT feed, org_id, season_year, tournament_id, violations, if(violations IS NULL, 'complete', 'failed') AS status,
    result_rows,
    CASE WHEN (SELECT amount = 1 FROM rebuilt WHERE measure = 'published')
        THEN if(violations IS NULL, result_rows, 0) END AS published_rows
FROM backfilled_event_faults

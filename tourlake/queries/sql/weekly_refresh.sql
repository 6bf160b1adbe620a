WITH facts AS (
    SELECT * FROM (
        SELECT count(*) FILTER (feed = 'primary' AND status = 'complete') AS loaded,
            count(*) FILTER (feed = 'primary' AND status = 'failed') AS refused,
            count(*) FILTER (feed = 'primary' AND status = 'deferred') AS waiting,
            count(*) FILTER (feed = 'league' AND status = 'complete') AS league_loaded
        FROM weekly_decisions
    ) POSITIONAL JOIN (
        SELECT map(list(measure), list(amount)) AS rebuilt
        FROM $WITH(backfilled_rebuild, backfill_decisions=weekly_decisions)
    )
), runs AS (
    SELECT *, unnest([1, 2]) AS run_no, CASE WHEN refused + waiting > 0 THEN 2 ELSE 1 END AS first_full_run FROM facts
)
SELECT run_no,
    CASE
        WHEN run_no < first_full_run THEN 'ingest_blocked'
        WHEN rebuilt['published'] = 1 THEN 'published'
        ELSE 'gate_blocked'
    END AS outcome,
    if(run_no = 1, loaded, 0) AS completed, if(run_no = 1, refused, 0) AS failed,
        if(run_no = 1, waiting, 0) AS deferred,
    if(run_no = first_full_run, league_loaded, 0) AS league_completed,
    if(outcome = 'published', rebuilt['players'], NULL) AS player_rows,
    if(outcome = 'published', rebuilt['teams'], NULL) AS team_rows
FROM runs

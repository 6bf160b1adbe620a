WITH rebuilds AS (
    SELECT 2 AS since, * FROM dashboard_contents
    UNION ALL SELECT 5, * FROM $WITH(backfilled_dashboard_contents, backfill_decisions=weekly_decisions)
), caches AS (
    SELECT 1 AS since, count(*) AS freshness_rows, max(fetched_at) AS latest_schedule_at FROM raw_schedules
    UNION ALL SELECT 3, count(*), max(fetched_at) FROM refreshed_raw_schedules
), refreshes AS (
    SELECT refresh_no, player_rows, team_rows, summary_rows, country_rows, freshness_rows, latest_event_date,
        latest_schedule_at,
        CASE
            WHEN player_rows IS NULL THEN 'not_ready'
            WHEN concat_ws(' ', player_rows, team_rows, latest_schedule_at)
                = lag(concat_ws(' ', player_rows, team_rows, latest_schedule_at)) OVER (ORDER BY refresh_no)
                THEN 'unchanged'
            ELSE 'exported'
        END AS outcome
    FROM (SELECT unnest([1, 2, 3, 4, 5]) AS refresh_no)
    ASOF LEFT JOIN rebuilds ON refresh_no >= rebuilds.since
    ASOF JOIN caches ON refresh_no >= caches.since
)
SELECT r.refresh_no, r.outcome, e.* EXCLUDE (refresh_no, outcome)
FROM refreshes r ASOF LEFT JOIN (SELECT * FROM refreshes WHERE outcome = 'exported') e ON r.refresh_no >= e.refresh_no

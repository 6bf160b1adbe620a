SELECT org_id, season_year, count(state) AS scheduled, count(*) FILTER (state = 'loaded') AS loaded,
    count(*) FILTER (state = 'upcoming') AS upcoming, count(*) FILTER (state = 'missing') AS missing,
    100 * loaded / nullif(scheduled, 0) AS loaded_pct, fetched_at AS schedule_checked_at
FROM raw_schedules LEFT JOIN schedule_coverage USING (org_id, season_year)
GROUP BY org_id, season_year, fetched_at

SELECT org_id, season_year,
    CASE WHEN response_id IS NULL THEN 'kept' WHEN old.payload IS NULL THEN 'inserted' ELSE 'replaced' END AS change,
    response_id, new.fetched_at, ifnull(len($JSON(new.payload)->'$.schedule[*]'), 0)::INTEGER AS scheduled_events
FROM refreshed_raw_schedules new LEFT JOIN raw_schedules old USING (org_id, season_year)

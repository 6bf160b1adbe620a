SELECT org_id, season_year, response_id, fetched_at,
    ifnull(len($JSON(payload)->'$.schedule[*]'), 0)::INTEGER AS scheduled_events
FROM cached_raw_schedules

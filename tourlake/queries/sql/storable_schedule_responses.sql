SELECT DISTINCT org_id, season_year, fetched_at, body AS payload, response_id
FROM schedule_responses
WHERE response_id IN (SELECT response_id FROM validate_schedules WHERE storable)

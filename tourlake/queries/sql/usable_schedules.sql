-- The cached schedules that pass every test.
SELECT org_id, season_year
FROM $WITH(validate_schedules, schedule_responses=schedules_as_responses)
WHERE reason IS NULL

SELECT *, NULL::BIGINT AS response_id
FROM raw_schedules ANTI JOIN storable_schedule_responses USING (org_id, season_year)
UNION ALL
SELECT * FROM storable_schedule_responses
QUALIFY row_number() OVER (PARTITION BY org_id, season_year ORDER BY fetched_at DESC, response_id DESC) = 1

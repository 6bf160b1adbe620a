SELECT *, NULL::BIGINT AS response_id FROM raw_schedules
UNION ALL
SELECT * FROM storable_schedule_responses ANTI JOIN raw_schedules USING (org_id, season_year)
QUALIFY row_number() OVER (PARTITION BY org_id, season_year ORDER BY fetched_at, response_id) = 1

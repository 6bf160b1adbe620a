SELECT row_number() OVER (ORDER BY org_id, season_year) AS response_id, org_id, season_year, payload AS body
FROM raw_schedules

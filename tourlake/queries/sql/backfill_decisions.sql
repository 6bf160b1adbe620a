SELECT * FROM backfill_attempts
WHERE checkpoint_status IS DISTINCT FROM 'failed'
WINDOW event AS (PARTITION BY feed, org_id, season_year, tournament_id)
QUALIFY arrival = coalesce(min(arrival) FILTER (status != 'deferred') OVER event, max(arrival) OVER event)

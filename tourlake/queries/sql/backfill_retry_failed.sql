SELECT feed, org_id, season_year, tournament_id, checkpoint_status AS previous_status, status, response_id, row_count,
    row_count::BIGINT AS visible_rows
FROM backfill_attempts
WINDOW event AS (PARTITION BY feed, org_id, season_year, tournament_id)
QUALIFY arrival = coalesce(min(arrival) FILTER (status = 'complete') OVER event, max(arrival) OVER event)

-- Every judged response for an eligible event that is not complete, numbered in order of arrival.
WITH responses AS (
    SELECT DISTINCT 'primary' AS feed, v.*, fetched_at, body
    FROM $WITH(validate_leaderboards, raw_schedules=cached_raw_schedules) v
    JOIN leaderboard_responses USING (response_id)
    WHERE round_id IS NULL
    UNION ALL BY NAME
    SELECT DISTINCT 'league' AS feed, v.*, v.league AS org_id, v.event_id AS tournament_id, competitors AS entries,
        fetched_at, body
    FROM validate_league_responses v JOIN league_responses USING (response_id)
)
SELECT *, CASE status WHEN 'complete' THEN entries ELSE 0 END AS row_count,
    row_number() OVER (ORDER BY fetched_at, response_id) AS arrival
FROM backfill_events JOIN responses USING (feed, org_id, season_year, tournament_id)
WHERE eligible AND checkpoint_status IS DISTINCT FROM 'complete'

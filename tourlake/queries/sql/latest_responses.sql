-- Each complete event's latest complete response, in the shape of a backfill's decisions.
WITH responses AS (
    SELECT DISTINCT 'primary' AS feed, v.*, fetched_at, body, c.tournament_name, c.row_count AS previous_row_count
    FROM validate_leaderboards v JOIN leaderboard_responses r USING (response_id)
    JOIN result_checkpoints c ON (c.org_id, c.season_year, c.tournament_id) = (v.org_id, v.season_year, v.tournament_id)
    WHERE round_id IS NULL AND v.status = 'complete' AND c.status = 'complete'
    UNION ALL BY NAME
    SELECT DISTINCT 'league' AS feed, v.*, v.league AS org_id, v.event_id AS tournament_id, competitors AS entries,
        fetched_at, body, c.row_count AS previous_row_count
    FROM validate_league_responses v JOIN league_responses USING (response_id)
    JOIN league_checkpoints c ON (c.league, c.season_year, c.event_id) = (v.league, v.season_year, v.event_id)
    WHERE v.status = 'complete' AND c.status = 'complete'
), listed AS (
    SELECT org_id, season_year, tournament_id, first(event ORDER BY entry_no) AS on_schedule
    FROM schedule_listings GROUP BY ALL
), loaded AS (
    SELECT org_id, season_year, tournament_id, first(doc->'schedule' ORDER BY raw_id) AS in_record
    FROM completed_records GROUP BY ALL
)
SELECT *, coalesce(on_schedule, in_record) AS event, entries AS row_count,
    row_number() OVER (ORDER BY fetched_at, response_id, feed) AS arrival
FROM responses
LEFT JOIN listed USING (org_id, season_year, tournament_id)
LEFT JOIN loaded USING (org_id, season_year, tournament_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY feed, org_id, season_year, tournament_id ORDER BY fetched_at DESC, response_id DESC)

WITH decided AS (
    SELECT league, season_year, event_id, event_name, status, row_count, response_id, reason, body,
        CASE status WHEN 'complete' THEN (SELECT ifnull(max(raw_id), 0) FROM raw_league_events) + arrival END AS raw_id
    FROM backfill_decisions WHERE feed = 'league'
)
SELECT * FROM league_checkpoints ANTI JOIN decided USING (league, season_year, event_id)
UNION ALL BY NAME
SELECT * FROM decided

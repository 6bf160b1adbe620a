SELECT * FROM raw_league_events
UNION ALL BY NAME
SELECT raw_id, [e FOR e IN json_extract(body, '$.events[*]') IF (e->>'id') = event_id][1]::VARCHAR AS payload
FROM backfilled_league_checkpoints
WHERE status = 'complete' AND response_id IS NOT NULL

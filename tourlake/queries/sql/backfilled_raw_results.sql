SELECT * FROM raw_results
UNION ALL BY NAME
SELECT (SELECT ifnull(max(raw_id), 0) FROM raw_results) + row_number() OVER () AS raw_id,
    'response ' || response_id AS source_run_id, response_id, entry_no,
    json_object(
        'tournament', context, CASE WHEN (entry->>'playerId') != '' THEN 'player' ELSE 'team' END, entry,
        'schedule', event)::VARCHAR AS payload
FROM (
    SELECT response_id, event, json_merge_patch(body, '{"leaderboardRows": null}') AS context,
        unnest(body->'$.leaderboardRows[*]') AS entry,
        generate_subscripts(body->'$.leaderboardRows[*]', 1)::INTEGER AS entry_no
    FROM backfill_decisions WHERE feed = 'primary' AND status = 'complete'
)

-- Completed raw records with their parsed payload.
SELECT r.raw_id, c.org_id, c.season_year, c.tournament_id, c.tournament_name,
    CASE
        WHEN json_exists(doc, '$.team') THEN 'team'
        WHEN (doc->>'$.player.firstName') LIKE '%/%' OR (doc->>'$.player.lastName') LIKE '%/%' THEN 'combined_team'
        WHEN json_exists(doc, '$.player') THEN 'player'
    END AS result_kind,
    r.source_run_id, r.ingested_at, doc
FROM (SELECT *, $JSON(payload) AS doc FROM raw_results) r
JOIN result_checkpoints c USING (source_run_id)
WHERE c.status = 'complete'
    AND json_extract_string(doc, ['$.tournament.orgId', '$.tournament.year', '$.tournament.tournId'])
        = [c.org_id, c.season_year, c.tournament_id]

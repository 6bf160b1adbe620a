SELECT raw_id, source_run_id, ingested_at, doc->>'$.tournament.orgId' AS org_id,
    doc->>'$.tournament.year' AS season_year, doc->>'$.tournament.tournId' AS tournament_id
FROM (SELECT *, $JSON(payload) AS doc FROM raw_results) ANTI JOIN completed_results USING (raw_id)

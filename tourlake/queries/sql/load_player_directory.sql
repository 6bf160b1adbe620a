SELECT source_run_id,
    CASE WHEN source_run_id IN (SELECT source_run_id FROM raw_directory) THEN 'stored' ELSE 'landed' END AS outcome,
    0::BIGINT AS refused_pages, count(*) AS stored_rows, max(ingested_at) AS ingested_at,
    source_run_id = (SELECT arg_max(source_run_id, (ingested_at, raw_id)) FROM landed_raw_directory) AS is_latest
FROM landed_raw_directory
GROUP BY source_run_id
UNION ALL
SELECT source_run_id, 'refused', count(reason), 0, NULL, false
FROM directory_entries ANTI JOIN landed_raw_directory USING (source_run_id)
GROUP BY source_run_id

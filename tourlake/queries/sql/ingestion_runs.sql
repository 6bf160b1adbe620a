SELECT source_run_id, count(*) AS raw_rows, min(ingested_at) AS started, max(ingested_at) AS finished
FROM raw_results
GROUP BY ALL

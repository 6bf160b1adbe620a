-- The raw directory once the whole fetches have been appended.
SELECT * FROM raw_directory
UNION ALL
SELECT (SELECT ifnull(max(raw_id), 0) FROM raw_directory)
    + row_number() OVER (ORDER BY source_run_id, page_id, entry_no),
    max(fetched_at) OVER (PARTITION BY source_run_id), source_run_id, person::VARCHAR
FROM directory_entries ANTI JOIN raw_directory USING (source_run_id)
QUALIFY count(reason) OVER (PARTITION BY source_run_id) = 0

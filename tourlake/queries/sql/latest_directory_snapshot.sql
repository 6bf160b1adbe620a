SELECT * FROM raw_directory
QUALIFY source_run_id = arg_max(source_run_id, (ingested_at, raw_id)) OVER ()

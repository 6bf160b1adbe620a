SELECT * EXCLUDE (doc) FROM completed_records

SELECT * FROM $WITH(completed_records,
    raw_results=backfilled_raw_results, result_checkpoints=backfilled_result_checkpoints)

SELECT * FROM $WITH(backfilled_entry_rows, backfill_decisions=corrected_responses)

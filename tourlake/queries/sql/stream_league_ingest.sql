SELECT * EXCLUDE (reason) FROM backfill_league_events WHERE response_id IS NOT NULL

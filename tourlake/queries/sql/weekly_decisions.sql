SELECT * FROM $WITH(backfill_decisions, cached_raw_schedules=refreshed_raw_schedules) WHERE season_year = '2026'

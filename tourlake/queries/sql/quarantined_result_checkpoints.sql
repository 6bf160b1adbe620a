SELECT c.* REPLACE (if(violations IS NULL, status, 'failed') AS status)
FROM backfilled_result_checkpoints c LEFT JOIN backfilled_event_faults f
    ON [feed, f.org_id, f.season_year, f.tournament_id] = ['primary', c.org_id, c.season_year, c.tournament_id]

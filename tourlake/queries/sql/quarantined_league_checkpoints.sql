SELECT c.* REPLACE (if(violations IS NULL, status, 'failed') AS status)
FROM backfilled_league_checkpoints c LEFT JOIN backfilled_event_faults f
    ON [feed, org_id, f.season_year, tournament_id] = ['league', league, c.season_year, event_id]

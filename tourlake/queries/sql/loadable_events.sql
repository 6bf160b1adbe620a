-- The events of usable schedules; an empty schedule keeps one row.
SELECT org_id, season_year, tournament_id, e.tournament_name, format, event_end_date, status AS checkpoint_status, event
FROM usable_schedules
LEFT JOIN schedule_listings e USING (org_id, season_year)
LEFT JOIN result_checkpoints USING (org_id, season_year, tournament_id)

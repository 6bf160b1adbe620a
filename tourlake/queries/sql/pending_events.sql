SELECT * EXCLUDE (event),
    row_number() OVER (PARTITION BY org_id, season_year ORDER BY event_end_date, tournament_id)::INTEGER AS queue_no
FROM loadable_events
WHERE event_end_date < '2026-09-09' AND ifnull(checkpoint_status, '') NOT IN ('complete', 'failed')

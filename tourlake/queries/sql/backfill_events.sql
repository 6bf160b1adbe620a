-- The events that a backfill of either feed looks at.
SELECT 'primary' AS feed, *, event_end_date < '2026-09-09' AS eligible,
    row_number() OVER (ORDER BY event_end_date, tournament_id) AS turn
FROM $WITH(loadable_events, raw_schedules=cached_raw_schedules)
UNION ALL BY NAME
SELECT 'league' AS feed, league AS org_id, season_year, event_id AS tournament_id, checkpoint_status,
    true AS eligible, listing_no AS turn
FROM listed_league_events

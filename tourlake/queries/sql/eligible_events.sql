SELECT * EXCLUDE (checkpoint_status, event) FROM loadable_events WHERE event_end_date < '2026-09-09'

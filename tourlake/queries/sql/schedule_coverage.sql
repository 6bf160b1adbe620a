SELECT e.*,
    CASE WHEN status = 'complete' THEN 'loaded' WHEN event_end_date > '2026-09-09' THEN 'upcoming' ELSE 'missing' END
        AS state,
    CASE status WHEN 'complete' THEN row_count END AS row_count
FROM schedule_events e LEFT JOIN result_checkpoints USING (org_id, season_year, tournament_id)

SELECT org_id, season_year, tournament_id, c.tournament_name, status, row_count, response_id, reason,
    count(raw_id) AS visible_rows
FROM backfilled_result_checkpoints c LEFT JOIN backfilled_completed_records USING (org_id, season_year, tournament_id)
GROUP BY ALL

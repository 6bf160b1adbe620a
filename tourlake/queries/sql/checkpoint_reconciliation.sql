SELECT org_id, season_year, tournament_id, c.tournament_name, status, c.source_run_id, error_text,
    updated_at, row_count,
    count(*) FILTER (result_kind = 'player') AS player_rows, count(*) FILTER (result_kind LIKE '%team') AS team_rows,
    count(result_kind) = max(row_count) AS agrees
FROM result_checkpoints c LEFT JOIN completed_results USING (org_id, season_year, tournament_id)
GROUP BY ALL

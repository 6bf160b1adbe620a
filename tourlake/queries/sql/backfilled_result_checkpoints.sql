WITH decided AS (
    SELECT org_id, season_year, tournament_id, ifnull(tournament_name, tournament_id) AS tournament_name, status,
        CASE status WHEN 'complete' THEN 'response ' || response_id END AS source_run_id, row_count, response_id, reason
    FROM backfill_decisions WHERE feed = 'primary'
)
SELECT * FROM result_checkpoints ANTI JOIN decided USING (org_id, season_year, tournament_id)
UNION ALL BY NAME
SELECT * FROM decided

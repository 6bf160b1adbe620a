WITH sides AS (
    SELECT * FROM (
        SELECT 'loaded' AS side, * FROM entry_rows
        UNION ALL SELECT 'latest', * FROM $WITH(backfilled_entry_rows, backfill_decisions=latest_responses)
    )
    QUALIFY 1 = row_number() OVER (
        PARTITION BY side, feed, org_id, season_year, tournament_id, entry_type, entry_id
        ORDER BY finish_position, score_text)
)
SELECT feed, org_id, season_year, tournament_id, entry_type, entry_id,
    CASE WHEN count(*) = 2 THEN 'changed' WHEN min(side) = 'loaded' THEN 'removed' ELSE 'added' END AS change,
    min(finish_position) FILTER (side = 'loaded') AS loaded_position,
    min(score_text) FILTER (side = 'loaded') AS loaded_score,
    min(finish_position) FILTER (side = 'latest') AS latest_position,
    min(score_text) FILTER (side = 'latest') AS latest_score
FROM sides
GROUP BY feed, org_id, season_year, tournament_id, entry_type, entry_id
HAVING count(*) = 1 OR loaded_position IS DISTINCT FROM latest_position OR loaded_score IS DISTINCT FROM latest_score

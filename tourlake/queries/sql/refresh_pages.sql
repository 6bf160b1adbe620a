WITH both_states AS (
    SELECT * FROM (SELECT false AS is_current, * FROM entry_rows UNION ALL SELECT true, * FROM corrected_entry_rows)
    LEFT JOIN (SELECT DISTINCT feed, org_id, season_year, tournament_id, true AS reloaded FROM provider_corrections)
        USING (feed, org_id, season_year, tournament_id)
), page_lines AS (
    SELECT 'event' AS kind, season_year || '/' || tournament_id AS page, * FROM both_states
    UNION ALL
    SELECT 'player', entry_id, * FROM both_states WHERE entry_type = 'individual' AND entry_id IS NOT NULL
)
SELECT kind, org_id, page,
    CASE
        WHEN bool_and(is_current) THEN 'added'
        WHEN NOT bool_or(is_current) THEN 'removed'
        WHEN bool_or(reloaded) THEN 'changed'
        ELSE 'kept'
    END AS change,
    count(*) FILTER (is_current) AS results,
    min(finish_rank) FILTER (is_current) AS best_finish,
    (sum(score_to_par) FILTER (is_current))::BIGINT AS total_to_par
FROM page_lines
GROUP BY kind, org_id, page

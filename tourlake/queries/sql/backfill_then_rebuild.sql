WITH rebuilds AS (
    SELECT *, max(amount) FILTER (measure = 'published') OVER (PARTITION BY attempt) AS published
    FROM (SELECT 1 AS attempt, * FROM rebuild_analytics UNION ALL SELECT 2, * FROM backfilled_rebuild)
)
SELECT * FROM backfilled_rebuild
UNION ALL
SELECT 'visible_' || measure, ifnull(arg_max(amount, attempt) FILTER (published = 1), 0)
FROM rebuilds WHERE measure IN ('players', 'teams') GROUP BY measure

WITH histories AS (
    SELECT org_id, season_year, tournament_id,
        list({'id': response_id, 'status': status} ORDER BY fetched_at, response_id) AS seen
    FROM validate_leaderboards
    JOIN (SELECT DISTINCT response_id, fetched_at FROM leaderboard_responses WHERE round_id IS NULL) USING (response_id)
    GROUP BY ALL
), applied AS (
    SELECT *, [{'id': NULL, 'status': status}] || seen AS steps,
        coalesce([s FOR s IN steps IF s.status IN ('complete', 'failed')][1], steps[-1]) AS plain,
        coalesce([s FOR s IN steps IF s.status = 'complete'][1], steps[-1]) AS retried
    FROM histories LEFT JOIN result_checkpoints USING (org_id, season_year, tournament_id)
)
SELECT org_id, season_year, tournament_id, plain.status AS status, plain.id AS response_id,
    retried.status AS status_with_retry, len(seen) AS responses
FROM applied

WITH people AS (
    SELECT org_id, player_id, count(*) AS starts,
        ifnull(player_id IN (SELECT player_id FROM player_countries), false) AS placed,
        ifnull(player_id IN (SELECT player_id FROM player_directory), false) AS listed
    FROM player_results GROUP BY org_id, player_id
)
SELECT org_id, count(*) AS players, count(*) FILTER (placed) AS players_with_country, sum(starts)::BIGINT AS results,
    ifnull(sum(starts) FILTER (placed), 0)::BIGINT AS results_with_country,
    100 * results_with_country / results AS result_percent,
    count(*) FILTER (NOT placed AND NOT listed) AS missing_unlisted,
    count(*) FILTER (NOT placed AND starts = 1) AS missing_one_start
FROM people GROUP BY org_id

SELECT status, row_number() OVER (ORDER BY count(*) DESC, status)::INTEGER AS place, count(*) AS results,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM (SELECT ifnull(player_status, 'unknown') AS status FROM player_results)
GROUP BY status

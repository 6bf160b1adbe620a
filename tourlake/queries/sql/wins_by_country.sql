SELECT org_id, row_number() OVER (PARTITION BY org_id ORDER BY wins DESC, country)::INTEGER AS place,
    country, wins, winners
FROM (
    SELECT org_id, CASE WHEN c.country != '' THEN c.country ELSE 'Country not listed' END AS country,
        count(*) AS wins, count(DISTINCT player_id) AS winners
    FROM player_results LEFT JOIN player_countries c USING (player_id)
    WHERE finish_rank = 1
    GROUP BY ALL
)
QUALIFY place <= 8

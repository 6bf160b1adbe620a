SELECT country_code, origin, min(country) AS country
FROM (
    SELECT country_code, country, 'directory' AS origin
    FROM player_directory SEMI JOIN player_dimension USING (player_id)
    WHERE regexp_full_match(country_code, '[A-Z]{3}')
    UNION ALL
    SELECT country_code, country, 'league' FROM league_player_countries WHERE country_code IS NOT NULL
)
GROUP BY country_code, origin
QUALIFY origin = min(origin) OVER (PARTITION BY country_code)

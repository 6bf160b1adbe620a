SELECT *, 'league' AS origin FROM league_player_countries
UNION ALL
SELECT player_id, country, country_code, 'directory'
FROM player_directory ANTI JOIN league_player_countries USING (player_id)
WHERE player_id IS NOT NULL AND country IS NOT NULL

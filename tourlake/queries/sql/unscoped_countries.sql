SELECT * FROM player_countries

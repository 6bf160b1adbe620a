SELECT * FROM player_results WHERE season_year IN ('2023', '2025')

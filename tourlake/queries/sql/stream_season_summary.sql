SELECT * FROM $WITH(player_season_summary, player_results=primary_player_results)

SELECT * FROM $WITH(view_lines, player_countries=unscoped_countries,
    result_checkpoints=chosen_result_checkpoints, league_checkpoints=chosen_league_checkpoints)

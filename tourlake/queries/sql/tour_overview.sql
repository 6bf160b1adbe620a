SELECT * FROM $WITH(overviews,
    result_checkpoints=chosen_result_checkpoints, league_checkpoints=chosen_league_checkpoints)

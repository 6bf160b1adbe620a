SELECT check_name, earlier.violations AS violations_before, later.violations AS violations_after,
    (SELECT amount = 1 FROM rebuild_analytics WHERE measure = 'published') AS published
FROM $WITH(quality_gate, player_results=published_player_results, team_results=published_team_results) earlier
JOIN $WITH(quality_gate, player_results=published_player_results, team_results=published_team_results,
    raw_results=backfilled_raw_results, result_checkpoints=backfilled_result_checkpoints,
    league_checkpoints=backfilled_league_checkpoints) later USING (check_name)

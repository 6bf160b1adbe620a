SELECT 'player_duplicate_key' AS check_name, count(*) AS violations FROM (
    SELECT 1 FROM player_results GROUP BY org_id, season_year, tournament_id, player_id HAVING count(player_id) > 1)
UNION ALL SELECT 'team_duplicate_key', count(*) FROM (
    SELECT 1 FROM team_results GROUP BY org_id, season_year, tournament_id, team_id HAVING count(team_id) > 1)
UNION ALL SELECT 'player_null_required', count(*) FROM player_results
    WHERE player_id IS NULL OR player_name IS NULL OR tournament_name IS NULL OR event_end_date IS NULL
UNION ALL SELECT 'team_null_required', count(*) FROM team_results
    WHERE team_id IS NULL OR members IS NULL OR event_end_date IS NULL
UNION ALL SELECT 'bad_status', count(*)
    FROM (SELECT status FROM result_checkpoints UNION ALL SELECT status FROM league_checkpoints)
    WHERE status NOT IN ('complete', 'failed', 'deferred')
UNION ALL SELECT 'dangling_raw_id', count(raw_id) FROM league_checkpoints ANTI JOIN raw_league_events USING (raw_id)

SELECT org_id, tournament_id, tournament_name FROM primary_player_results
UNION
SELECT org_id, tournament_id, tournament_name FROM team_results

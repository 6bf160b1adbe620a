SELECT raw_id, org_id, season_year, tournament_id, tournament_name, team_id, members, finish_position, score_to_par
FROM team_results
WHERE finish_position = '1'

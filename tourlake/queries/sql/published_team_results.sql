SELECT * FROM team_results WHERE (SELECT amount = 1 FROM rebuild_analytics WHERE measure = 'published')

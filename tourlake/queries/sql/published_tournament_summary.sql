SELECT *, NULL::VARCHAR AS blocked_by FROM tournament_summary
WHERE (SELECT amount = 1 FROM rebuild_analytics WHERE measure = 'published')

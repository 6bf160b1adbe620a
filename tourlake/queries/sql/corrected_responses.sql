SELECT * FROM latest_responses SEMI JOIN provider_corrections USING (feed, org_id, season_year, tournament_id)

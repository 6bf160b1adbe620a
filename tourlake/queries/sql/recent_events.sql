SELECT org_id, place, season_year, tournament_id, tournament_name, event_end_date, event_type, entries,
    CASE place WHEN 1 THEN winners END AS winners, CASE place WHEN 1 THEN winning_score END AS winning_score
FROM event_catalog JOIN event_winners USING (org_id, season_year, tournament_id)
WHERE place <= 4

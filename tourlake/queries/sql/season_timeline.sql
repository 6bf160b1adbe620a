SELECT org_id, season_year, tournament_id,
    row_number() OVER (PARTITION BY org_id, season_year ORDER BY event_end_date, tournament_id)::INTEGER AS event_no,
    tournament_name, event_end_date, field_size, missed_cut,
    m.purse, m.winners_share, m.fedex_points, m.format, m.cut_score, m.week_number
FROM tournament_summary LEFT JOIN event_metadata m USING (org_id, season_year, tournament_id)

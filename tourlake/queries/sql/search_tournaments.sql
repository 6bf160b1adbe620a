SELECT org_id, season_year, tournament_id,
    row_number() OVER (
        PARTITION BY org_id ORDER BY purse DESC, event_end_date DESC, season_year, tournament_id)::INTEGER AS place,
    tournament_name, event_end_date, course_name, winner, purse
FROM tournament_summary
WHERE tournament_name ILIKE '%eld%' OR course_name ILIKE '%eld%' OR winner ILIKE '%eld%'

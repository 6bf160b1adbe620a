SELECT org_id,
    row_number() OVER (
        PARTITION BY org_id ORDER BY event_end_date, season_year, tournament_id, entry_no)::INTEGER AS place,
    season_year, tournament_id, tournament_name, event_end_date, purse
FROM schedule_coverage
WHERE state = 'upcoming'
QUALIFY place <= 4

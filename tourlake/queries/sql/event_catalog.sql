SELECT *,
    row_number() OVER (
        PARTITION BY org_id ORDER BY event_end_date DESC, tournament_name, season_year, tournament_id
    )::INTEGER AS place
FROM (
    SELECT org_id, season_year, tournament_id, min(tournament_name) AS tournament_name,
        max(event_end_date) AS event_end_date, min(entry_type) AS event_type, count(*) AS entries
    FROM all_entries GROUP BY ALL
)

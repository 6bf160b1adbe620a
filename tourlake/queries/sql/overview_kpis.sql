SELECT org_id, season_year, events, individual_events, events - individual_events AS team_events,
    players, player_records, team_records, winners, first_date, last_date
FROM (
    SELECT org_id, season_year, count(*) AS events, count(*) FILTER (event_type = 'individual') AS individual_events,
        min(event_end_date) AS first_date, max(event_end_date) AS last_date
    FROM event_catalog GROUP BY ALL
) JOIN (
    SELECT org_id, season_year,
        count(DISTINCT entry_id) FILTER (entry_type = 'individual') AS players,
        count(*) FILTER (entry_type = 'individual') AS player_records,
        count(*) FILTER (entry_type = 'team') AS team_records,
        count(DISTINCT entry_id) FILTER (entry_type = 'individual' AND finish_rank = 1) AS winners
    FROM all_entries GROUP BY ALL
) USING (org_id, season_year)

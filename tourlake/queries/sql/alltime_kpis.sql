SELECT org_id, seasons, events, individual_events, events - individual_events AS team_events,
    coalesce(players, 0) AS players, coalesce(winners, 0) AS winners, coalesce(titles, 0) AS titles
FROM (
    SELECT org_id, count(DISTINCT season_year) AS seasons, count(*) AS events,
        count(*) FILTER (event_type = 'individual') AS individual_events
    FROM event_catalog GROUP BY ALL
) LEFT JOIN (
    SELECT org_id, count(DISTINCT player_id) AS players, count(*) FILTER (finish_rank = 1) AS titles,
        count(DISTINCT player_id) FILTER (finish_rank = 1) AS winners
    FROM player_results GROUP BY ALL
) USING (org_id)

-- Each tour's overview over all seasons.
WITH leaders AS (
    SELECT org_id,
        list(concat(player_id, ':', player_name, ':', top_10s)
            ORDER BY top_10s DESC, wins DESC, player_name, player_id) AS by_top_10s,
        list(concat(player_id, ':', player_name, ':', wins)
            ORDER BY wins DESC, top_10s DESC, player_name, player_id) AS by_wins
    FROM player_totals GROUP BY ALL
), played AS (
    SELECT org_id, count(*) AS events, count(*) FILTER (event_type = 'individual') AS individual_events,
        min(event_end_date) AS first_date, max(event_end_date) AS last_date,
        max(tournament_name) FILTER (place = 1) AS latest_event, max(winners) FILTER (place = 1) AS latest_winners
    FROM event_catalog JOIN event_winners USING (org_id, season_year, tournament_id) GROUP BY ALL
), entered AS (
    SELECT org_id,
        count(DISTINCT entry_id) FILTER (entry_type = 'individual') AS players,
        count(*) FILTER (entry_type = 'individual') AS player_records,
        count(*) FILTER (entry_type = 'team') AS team_records,
        count(DISTINCT entry_id) FILTER (entry_type = 'individual' AND finish_rank = 1) AS winners
    FROM all_entries GROUP BY ALL
)
SELECT org_id, events, individual_events, events - individual_events AS team_events,
    players, player_records, team_records, winners, first_date, last_date,
    array_to_string(by_top_10s[:8], '|') AS top_10s_leaders, array_to_string(by_wins[:8], '|') AS wins_leaders,
    latest_event, latest_winners
FROM played JOIN entered USING (org_id) LEFT JOIN leaders USING (org_id)

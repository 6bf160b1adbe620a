-- What an export would hold after a rebuild; no row if the gate blocks it.
SELECT (SELECT count(*) FROM player_results) AS player_rows, (SELECT count(*) FROM team_results) AS team_rows,
    (SELECT count(*) FROM player_season_summary) AS summary_rows,
    (SELECT count(*) FROM player_countries) AS country_rows,
    (SELECT max(event_end_date) FROM player_results) AS latest_event_date
FROM rebuild_analytics WHERE measure = 'published' AND amount = 1

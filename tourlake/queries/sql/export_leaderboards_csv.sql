SELECT $CELL(org_id) AS org_id, $CELL(season_year) AS season_year, $CELL(tournament_id) AS tournament_id,
    $CELL(tournament_name) AS tournament, concat(event_end_date) AS date, entry_type AS type, $CELL(entry_name) AS name,
    $CELL(finish_position) AS position, concat(score_to_par) AS score_to_par, $CELL(score_text) AS score_text,
    $CELL(country) AS country, concat(rounds_played) AS rounds_played, $CELL(player_status) AS status
FROM entry_rows LEFT JOIN player_countries ON entry_type = 'individual' AND entry_id = player_id

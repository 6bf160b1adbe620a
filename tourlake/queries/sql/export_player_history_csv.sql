SELECT $CELL(org_id) AS org_id, $CELL(player_id) AS player_id, $CELL(tournament_name) AS tournament_name,
    concat(event_end_date) AS event_end_date, $CELL(player_name) AS player_name,
    $CELL(finish_position) AS finish_position, concat(score_to_par) AS score_to_par,
    concat(rounds_played) AS rounds_played
FROM player_results

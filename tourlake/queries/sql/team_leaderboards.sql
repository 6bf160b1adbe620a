SELECT org_id, season_year, tournament_id,
    row_number() OVER (
        PARTITION BY org_id, season_year, tournament_id ORDER BY $RANK(finish_position), team_id, raw_id
    )::INTEGER AS place,
    team_id, array_to_string([concat_ws(' ', m.given, m.family) FOR m IN members], ' / ') AS team_name,
    finish_position, $RANK(finish_position) AS finish_rank, score_text, score_to_par
FROM team_sheets

SELECT org_id, season_year, tournament_id,
    row_number() OVER (
        PARTITION BY org_id, season_year, tournament_id
        ORDER BY finish_rank, CASE entry_type WHEN 'team' THEN entry_id ELSE entry_name END,
            entry_id, finish_position, entry_name, entry_type, score_label
    )::INTEGER AS place,
    entry_type, entry_id, entry_name, finish_position, score_label, finish_rank, score_to_par, rounds_played
FROM entry_rows

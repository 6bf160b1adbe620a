SELECT org_id, season_year, tournament_id,
    row_number() OVER (
        PARTITION BY event_key
        ORDER BY score_to_par, CASE entry_type WHEN 'team' THEN entry_id ELSE entry_name END,
            entry_id, finish_position, entry_name, entry_type
    )::INTEGER AS place,
    entry_type, entry_id, entry_name, finish_position, score_to_par, entries AS field_size
FROM entry_rows JOIN event_catalog USING (org_id, season_year, tournament_id)
WHERE contains(lower(array_to_string(people, ' ')), 'van')

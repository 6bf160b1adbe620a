SELECT row_number() OVER (ORDER BY score_to_par, strokes, raw_id, entry_no)::INTEGER AS place,
    * EXCLUDE (raw_id, entry_no)
FROM round_results
QUALIFY place <= 15

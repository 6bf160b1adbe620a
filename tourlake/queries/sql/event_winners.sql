SELECT org_id, season_year, tournament_id, count(*) FILTER (finish_rank = 1) AS winner_count,
    string_agg(array_to_string(people, ' & '), ', ' ORDER BY turn) FILTER (finish_rank = 1) AS winners,
    arg_min(score_label, turn) FILTER (finish_rank = 1) AS winning_score
FROM (
    SELECT *, row_number() OVER (
        ORDER BY entry_type, CASE entry_type WHEN 'team' THEN entry_id END, entry_name, entry_id, score_label) AS turn
    FROM entry_rows
)
GROUP BY ALL

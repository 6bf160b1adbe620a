SELECT org_id, player_id, start_no, season_year, tournament_id, event_end_date, finish_position, finish_rank,
    CASE WHEN ranked THEN dense_rank() OVER (PARTITION BY org_id, player_id, ranked ORDER BY island) END::INTEGER
        AS run_no,
    CASE WHEN ranked THEN count(*) OVER (PARTITION BY org_id, player_id, ranked, island) END::INTEGER AS run_length
FROM (
    SELECT *, finish_rank IS NOT NULL AS ranked,
        start_no - row_number() OVER (PARTITION BY org_id, player_id, ranked ORDER BY start_no) AS island
    FROM player_history
)

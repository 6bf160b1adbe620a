SELECT org_id, player_id,
    row_number() OVER (
        PARTITION BY org_id, player_id ORDER BY event_end_date, season_year, tournament_id, raw_id, entry_no
    )::INTEGER AS start_no,
    season_year, tournament_id, tournament_name, event_end_date, finish_position, finish_rank, score_text,
    score_to_par, player_status, rounds_played, total_strokes, round_detail
FROM player_starts LEFT JOIN scorecards USING (org_id, season_year, tournament_id, player_id)

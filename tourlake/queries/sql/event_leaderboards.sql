SELECT org_id, season_year, tournament_id,
    row_number() OVER (
        PARTITION BY org_id, season_year, tournament_id ORDER BY finish_rank, player_name, player_id, raw_id, entry_no
    )::INTEGER AS place,
    player_id, player_name, finish_position, finish_rank, score_text, score_to_par, player_status, rounds_played,
    total_strokes, round_detail
FROM player_starts LEFT JOIN scorecards USING (org_id, season_year, tournament_id, player_id)

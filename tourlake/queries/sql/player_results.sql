SELECT feed, org_id, season_year, tournament_id, player_id, tournament_name, event_end_date, player_name,
    finish_position, finish_rank, score_text, score_to_par, player_status, rounds_played,
    raw_id, source_run_id, ingested_at
FROM player_starts

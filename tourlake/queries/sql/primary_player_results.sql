SELECT raw_id, org_id, season_year, tournament_id, player->>'playerId' AS player_id, tournament_name,
    $XDATE(ended) AS event_end_date,
    concat_ws(' ', player->>'firstName', player->>'lastName') AS player_name,
    finish_position, $RANK(finish_position) AS finish_rank, score_text,
    CASE WHEN (doc->>'$.schedule.format') IS DISTINCT FROM 'stableford' THEN $SCORE(score_text) END AS score_to_par,
    player->>'status' AS player_status,
    coalesce(len(player->'$.rounds[*]'), 0)::INTEGER AS rounds_played,
    source_run_id, ingested_at
FROM (
    SELECT *, doc->'player' AS player, doc->'$.schedule.date.end' AS ended,
        doc->>'$.player.position' AS finish_position, doc->>'$.player.total' AS score_text
    FROM completed_records WHERE result_kind = 'player'
)

SELECT org_id, season_year, tournament_id, entry_no, response_id, result_kind,
    CASE result_kind WHEN 'team' THEN doc->>'$.team.teamId' ELSE doc->>'$.player.playerId' END AS entry_id
FROM backfilled_completed_records JOIN backfilled_raw_results USING (raw_id)
WHERE response_id IS NOT NULL

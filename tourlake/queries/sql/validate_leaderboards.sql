WITH formats AS (
    SELECT org_id, season_year, tournament_id, first(format ORDER BY entry_no) AS format
    FROM schedule_events GROUP BY ALL
), boards AS (
    SELECT DISTINCT *, $JSON(body) AS doc, doc->'roundId' AS round_shown
    FROM leaderboard_responses LEFT JOIN formats USING (org_id, season_year, tournament_id)
), listed AS (
    SELECT response_id, round_id IS NULL AND format = 'team' AS teams_allowed,
        unnest(doc->'$.leaderboardRows[*]') AS entry, generate_subscripts(doc->'$.leaderboardRows[*]', 1) AS entry_no
    FROM boards
), entry_faults AS (
    SELECT response_id, count(*) AS listed_entries,
        arg_min(CASE
            WHEN json_type(entry) IS DISTINCT FROM 'OBJECT' THEN 'entry_not_object'
            WHEN (entry->>'playerId') != '' THEN NULL
            WHEN teams_allowed AND (entry->>'teamId') != '' AND len(entry->'$.players[*]') > 0
                AND len([id FOR id IN json_extract_string(entry, '$.players[*].playerId') IF id != ''])
                    = len(entry->'$.players[*]') THEN NULL
            ELSE 'entry_identity'
        END, entry_no) AS entry_fault
    FROM listed GROUP BY ALL
), reasons AS (
    SELECT *,
        CASE
            WHEN doc IS NULL THEN 'invalid_json'
            WHEN json_type(doc) != 'OBJECT' THEN 'not_object'
            WHEN json_extract_string(doc, ['orgId', 'year', 'tournId'])
                IS DISTINCT FROM [org_id, season_year, tournament_id]
                OR round_id IS NOT NULL AND $XINT(round_shown)::VARCHAR IS DISTINCT FROM round_id
                    THEN 'request_mismatch'
            WHEN listed_entries IS NULL THEN 'no_rows'
            WHEN entry_fault IS NOT NULL THEN entry_fault
            WHEN lower(doc->>'status') IS DISTINCT FROM 'official' THEN 'not_official'
        END AS reason
    FROM boards LEFT JOIN entry_faults USING (response_id)
)
SELECT response_id, org_id, season_year, tournament_id,
    CASE WHEN reason IS NULL THEN 'complete' WHEN reason = 'not_official' THEN 'deferred' ELSE 'failed' END AS status,
    reason, CASE status WHEN 'failed' THEN 0 ELSE listed_entries END::INTEGER AS entries
FROM reasons

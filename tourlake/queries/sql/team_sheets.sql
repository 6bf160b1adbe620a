-- Team results with their members as a list.
WITH sources AS (
    SELECT *, doc->'$.schedule.date.end' AS ended,
        CASE result_kind WHEN 'team' THEN doc->'team' ELSE doc->'player' END AS entry
    FROM completed_records WHERE result_kind LIKE '%team'
), labelled AS (
    SELECT *, entry->>'position' AS finish_position, entry->>'total' AS score_text,
        CASE result_kind
            WHEN 'team' THEN [
                {'id': m->>'playerId', 'given': m->>'firstName', 'family': m->>'lastName'}
                FOR m IN json_extract(entry, '$.players[*]')]
            ELSE [
                {'id': NULL, 'given': '', 'family': trim(piece, ' ')}
                FOR piece IN string_split(concat_ws(' ', entry->>'firstName', entry->>'lastName'), '/')
                IF trim(piece, ' ') != '']
        END AS people
    FROM sources
)
SELECT raw_id, org_id, season_year, tournament_id, tournament_name, result_kind,
    CASE result_kind WHEN 'team' THEN entry->>'teamId' ELSE entry->>'playerId' END AS team_id,
    $XDATE(ended) AS event_end_date, CASE WHEN len(people) > 0 THEN people END AS members,
    finish_position, score_text, $SCORE(score_text) AS score_to_par, source_run_id, ingested_at
FROM labelled

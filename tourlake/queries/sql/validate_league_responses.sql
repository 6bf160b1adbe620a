WITH documents AS (
    SELECT DISTINCT *, $JSON(body) AS doc FROM league_responses
), found AS (
    SELECT *, [e FOR e IN json_extract(doc, '$.events[*]') IF (e->>'id') = event_id][1] AS event FROM documents
), reasons AS (
    SELECT *, event->'$.competitions[0].competitors[*]' AS field,
        CASE
            WHEN doc IS NULL THEN 'invalid_json'
            WHEN event IS NULL THEN 'event_missing'
            WHEN (event->>'$.status.type.name') IS DISTINCT FROM 'STATUS_FINAL' THEN 'not_final'
            WHEN json_type(event, '$.competitions[*]') IS DISTINCT FROM ['OBJECT'] THEN 'not_single_board'
            WHEN len(field) = 0 THEN 'no_competitors'
            WHEN len([c FOR c IN field IF (c->>'$.athlete.id') != '']) < len(field) THEN 'missing_athlete'
        END AS reason
    FROM found
)
SELECT response_id, league, season_year, event_id,
    CASE WHEN reason IS NULL THEN 'complete' WHEN reason = 'not_final' THEN 'deferred' ELSE 'failed' END AS status,
    reason, CASE WHEN status != 'failed' THEN event->>'name' END AS event_name,
    CASE status WHEN 'complete' THEN len(field) ELSE 0 END::INTEGER AS competitors
FROM reasons

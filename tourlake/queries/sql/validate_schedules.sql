WITH documents AS (
    SELECT *,
        CASE
            WHEN doc IS NULL THEN 'invalid_json'
            WHEN (doc->>'year') IS DISTINCT FROM season_year OR json_type(doc, '$.schedule') IS DISTINCT FROM 'ARRAY'
                THEN 'wrong_structure'
            WHEN ifnull(doc->>'orgId', '1') != org_id THEN 'wrong_tour'
        END AS fault
    FROM (SELECT DISTINCT *, $JSON(body) AS doc FROM schedule_responses)
), listed AS (
    SELECT response_id, unnest(doc->'$.schedule[*]') AS event, generate_subscripts(doc->'$.schedule[*]', 1) AS entry_no
    FROM documents
), judged AS (
    SELECT response_id, entry_no,
        CASE
            WHEN json_type(event, '$.tournId') IS DISTINCT FROM 'VARCHAR' OR id = '' THEN 'bad_id'
            WHEN $XDATE(ended) IS NULL THEN 'bad_date'
            WHEN row_number() OVER (PARTITION BY response_id, id ORDER BY entry_no) > 1 THEN 'duplicate_id'
        END AS event_fault
    FROM (SELECT *, event->>'tournId' AS id, event->'$.date.end' AS ended FROM listed)
)
SELECT response_id, org_id, season_year, fault IS NULL AS storable, coalesce(fault, event_fault) AS reason,
    CASE WHEN fault IS NULL THEN len(doc->'$.schedule[*]') END::INTEGER AS scheduled_events
FROM documents
LEFT JOIN (SELECT response_id, arg_min(event_fault, entry_no) AS event_fault FROM judged GROUP BY ALL)
    USING (response_id)

-- Scheduled events with their source element.
WITH listed AS (
    SELECT org_id, season_year, unnest(doc->'$.schedule[*]') AS event,
        generate_subscripts(doc->'$.schedule[*]', 1)::INTEGER AS entry_no
    FROM (SELECT *, $JSON(payload) AS doc FROM raw_schedules)
)
SELECT org_id, season_year, entry_no, event->>'tournId' AS tournament_id, event->>'name' AS tournament_name,
    event->>'format' AS format, $XDATE(ended) AS event_end_date, $XINT(prize) AS purse, event
FROM (SELECT *, event->'$.date.end' AS ended, event->'purse' AS prize FROM listed)

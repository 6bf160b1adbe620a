SELECT org_id, season_year, tournament_id, max(event->>'name') AS schedule_name, max(event->>'format') AS format,
    max(event->>'$.date.weekNumber') AS week_number, max($XINT(prize)) AS purse, max($XINT(share)) AS winners_share,
    max(TRY_CAST($XINT(points) AS INTEGER)) AS fedex_points, max(line->>'cutScore') AS cut_score,
    max(TRY_CAST($XINT(survivors) AS INTEGER)) AS cut_count
FROM (
    SELECT *, doc->'schedule' AS event, event->'purse' AS prize, event->'winnersShare' AS share,
        event->'fedexCupPoints' AS points, doc->'$.tournament.cutLines[0]' AS line, line->'cutCount' AS survivors
    FROM completed_records
)
GROUP BY ALL

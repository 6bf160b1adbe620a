-- League results with the flag of each competitor.
WITH events AS (
    SELECT c.league AS org_id, c.season_year, c.event_id AS tournament_id, raw_id, ingested_at, $JSON(payload) AS doc
    FROM league_checkpoints c JOIN raw_league_events USING (raw_id) WHERE status = 'complete'
), listed AS (
    SELECT * EXCLUDE (doc), doc->>'name' AS tournament_name, to_json(doc->>'endDate') AS ended,
        unnest(doc->'$.competitions[0].competitors[*]') AS entry,
        generate_subscripts(doc->'$.competitions[0].competitors[*]', 1)::INTEGER AS entry_no
    FROM events
), labelled AS (
    SELECT *, (entry->>'$.status.type.name') = 'STATUS_FINISH' AS finished,
        entry->>'$.status.position.displayName' AS shown, entry->>'$.score.displayValue' AS score_text
    FROM listed
)
SELECT org_id, season_year, tournament_id, entry_no, 'espn-' || (entry->>'$.athlete.id') AS player_id,
    tournament_name, $XDATE(ended) AS event_end_date, entry->>'$.athlete.displayName' AS player_name,
    CASE
        WHEN finished THEN shown
        WHEN length(entry->>'$.status.displayValue') > 0 THEN entry->>'$.status.displayValue'
        ELSE entry->>'$.status.type.shortDetail'
    END AS finish_position,
    CASE WHEN finished THEN $RANK(shown) END AS finish_rank,
    score_text, $SCORE(score_text) AS score_to_par, entry->>'$.status.type.description' AS player_status,
    coalesce(len(entry->'$.linescores[*].value'), 0)::INTEGER AS rounds_played, raw_id, ingested_at,
    entry->>'$.athlete.flag.alt' AS flag_name, entry->>'$.athlete.flag.href' AS flag_url
FROM labelled

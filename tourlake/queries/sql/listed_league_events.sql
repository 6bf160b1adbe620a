WITH items AS (
    SELECT *, unnest(doc->'$.items[*]') AS item, generate_subscripts(doc->'$.items[*]', 1) AS entry_no
    FROM (SELECT *, $JSON(body) AS doc FROM league_listings)
), firsts AS (
    SELECT *, regexp_extract(item->>'$."$ref"', '(?s)/events/(.*?)(\?|/events/|$)', 1) AS event_id
    FROM items WHERE event_id != ''
    QUALIFY row_number() OVER (PARTITION BY league, season_year, event_id
        ORDER BY fetched_at, response_id, entry_no) = 1
), numbered AS (
    SELECT league, season_year, event_id,
        row_number() OVER (PARTITION BY league, season_year ORDER BY fetched_at, response_id, entry_no)::INTEGER
            AS listing_no,
        status AS checkpoint_status, ifnull(status, '') NOT IN ('complete', 'failed') AS pending
    FROM firsts LEFT JOIN league_checkpoints USING (league, season_year, event_id)
)
SELECT * EXCLUDE (pending),
    CASE WHEN pending THEN row_number() OVER (PARTITION BY league, season_year, pending ORDER BY listing_no)
        END::INTEGER
        AS queue_no
FROM numbered

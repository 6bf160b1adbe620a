-- The players on each directory page with their source element.
WITH scripts AS (
    SELECT DISTINCT *,
        regexp_extract(html, '(?s)<script id="__NEXT_DATA__" type="application/json">(.*?)</script>', 1) AS script
    FROM directory_pages
), found AS (
    SELECT *, $JSON(script) AS doc,
        [q FOR q IN json_extract(doc, '$.props.pageProps.dehydratedState.queries[*]')
            IF (q->>'$.queryKey[0]') = 'playerDirectory'][1] AS directory
    FROM scripts
), judged AS (
    SELECT *, directory->'$.state.data.players[*]' AS people,
        CASE
            WHEN doc IS NULL THEN 'no_data'
            WHEN directory IS NULL THEN 'no_directory'
            WHEN len([p FOR p IN people IF (p->>'id') != '']) < greatest(len(people), 1) THEN 'bad_players'
        END AS reason
    FROM found
)
SELECT page_id, generate_subscripts(people, 1)::INTEGER AS entry_no, source_run_id, reason, fetched_at,
    unnest(people) AS person
FROM judged WHERE reason IS NULL
UNION ALL
SELECT page_id, 0, source_run_id, reason, fetched_at, NULL FROM judged WHERE reason IS NOT NULL

-- Every complete event with its number of results and the checks that it fails on its own.
WITH events AS (
    SELECT ['primary', org_id, season_year, tournament_id] AS event, row_count, NULL AS raw_id
    FROM result_checkpoints WHERE status = 'complete'
    UNION ALL
    SELECT ['league', league, season_year, event_id], row_count, raw_id
    FROM league_checkpoints WHERE status = 'complete'
), records AS (
    SELECT ['primary', org_id, season_year, tournament_id] AS event, * FROM completed_records
), players AS (
    SELECT [feed, org_id, season_year, tournament_id] AS event, * FROM player_results
), teams AS (
    SELECT ['primary', org_id, season_year, tournament_id] AS event, * FROM team_results
), unread AS (
    SELECT event, score_text FROM teams WHERE score_to_par IS NULL
    UNION ALL
    SELECT event, score_text FROM players
    WHERE score_to_par IS NULL AND NOT (feed = 'primary'
        AND raw_id IN (SELECT raw_id FROM records WHERE (doc->>'$.schedule.format') = 'stableford'))
), faults(event, check_name, amount) AS (
    SELECT event, 'checkpoint_counts', 1 FROM events e
        WHERE event[1] = 'primary' AND row_count != (SELECT count(*) FROM records r WHERE r.event = e.event)
    UNION ALL SELECT event, 'espn_player_count', row_count FROM events WHERE event[1] = 'league'
    UNION ALL SELECT event, 'espn_player_count', -1 FROM players WHERE feed = 'league'
    UNION ALL SELECT event, 'unclassified_raw_rows', 1 FROM records
        WHERE len(list_intersect(json_keys(doc), ['player', 'team'])) != 1
    UNION ALL SELECT event, 'team_in_player_results', 1 FROM players WHERE contains(player_name, '/')
    UNION ALL SELECT event, 'missing_player_identity', 1 FROM players
        WHERE regexp_full_match(player_name, ' *') OR regexp_full_match(player_id, ' *')
    UNION ALL SELECT event, 'unexpected_score_format', 1 FROM unread
        WHERE NOT regexp_full_match(upper(score_text), ' *(|-|--|WD|DQ|DNS|CUT) *')
    UNION ALL SELECT event, 'player_duplicate_key', 1 FROM players GROUP BY event, player_id HAVING count(player_id) > 1
    UNION ALL SELECT event, 'team_duplicate_key', 1 FROM teams GROUP BY event, team_id HAVING count(team_id) > 1
    UNION ALL SELECT event, 'player_null_required', 1 FROM players
        WHERE player_id IS NULL OR player_name IS NULL OR tournament_name IS NULL OR event_end_date IS NULL
    UNION ALL SELECT event, 'team_null_required', 1 FROM teams
        WHERE team_id IS NULL OR members IS NULL OR event_end_date IS NULL
    UNION ALL SELECT event, 'dangling_raw_id', 1 FROM events ANTI JOIN raw_league_events USING (raw_id)
        WHERE raw_id IS NOT NULL
), failed AS (
    SELECT event, check_name || ':' || abs(sum(amount)) AS fault FROM faults GROUP BY event, check_name
    HAVING sum(amount) != 0
)
SELECT event[1] AS feed, event[2] AS org_id, event[3] AS season_year, event[4] AS tournament_id,
    (SELECT string_agg(fault, '|' ORDER BY fault) FROM failed f WHERE f.event = e.event) AS violations,
    (SELECT count(*) FROM players p WHERE p.event = e.event)
        + (SELECT count(*) FROM teams t WHERE t.event = e.event) AS result_rows
FROM events e

WITH shown AS (
    SELECT source_run_id, count(*) AS visible_rows FROM completed_records GROUP BY ALL
), loaded AS (
    SELECT * FROM result_checkpoints LEFT JOIN shown USING (source_run_id) WHERE status = 'complete'
), balance(check_name, amount) AS (
    SELECT unnest(['player_count', 'espn_player_count', 'team_count']), 0
    UNION ALL SELECT 'player_count', 1 FROM completed_records WHERE result_kind = 'player'
    UNION ALL SELECT 'team_count', 1 FROM completed_records WHERE result_kind LIKE '%team'
    UNION ALL SELECT 'espn_player_count', row_count FROM league_checkpoints WHERE status = 'complete'
    UNION ALL SELECT CASE feed WHEN 'primary' THEN 'player_count' ELSE 'espn_player_count' END, -1 FROM player_results
    UNION ALL SELECT 'team_count', -1 FROM team_results
), unread AS (
    SELECT score_text FROM team_results WHERE score_to_par IS NULL
    UNION ALL
    SELECT score_text FROM player_results
    WHERE score_to_par IS NULL AND NOT (feed = 'primary'
        AND raw_id IN (SELECT raw_id FROM completed_records WHERE (doc->>'$.schedule.format') = 'stableford'))
)
SELECT check_name, abs(sum(amount))::BIGINT AS violations FROM balance GROUP BY ALL
UNION ALL SELECT 'checkpoint_counts', count(*) FROM loaded WHERE row_count != ifnull(visible_rows, 0)
UNION ALL SELECT 'no_completed_events', (count(*) = 0)::BIGINT FROM loaded
UNION ALL SELECT 'unclassified_raw_rows', count(*) FROM completed_records
    WHERE len(list_intersect(json_keys(doc), ['player', 'team'])) != 1
UNION ALL SELECT 'team_in_player_results', count(*) FROM player_results WHERE contains(player_name, '/')
UNION ALL SELECT 'missing_player_identity', count(*) FROM player_results
    WHERE regexp_full_match(player_name, ' *') OR regexp_full_match(player_id, ' *')
UNION ALL SELECT 'unexpected_score_format', count(*) FROM unread
    WHERE NOT regexp_full_match(upper(score_text), ' *(|-|--|WD|DQ|DNS|CUT) *')

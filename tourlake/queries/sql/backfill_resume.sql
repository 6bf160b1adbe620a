WITH stored(feed, org_id, season_year, tournament_id, stored_count) AS (
    SELECT 'primary', org_id, season_year, tournament_id, row_count FROM result_checkpoints
    UNION ALL
    SELECT 'league', league, season_year, event_id, row_count FROM league_checkpoints
)
SELECT feed, org_id, season_year, tournament_id,
    coalesce(
        CASE WHEN e.turn = min(e.turn) OVER (PARTITION BY feed, org_id, season_year) THEN d.status END,
        e.checkpoint_status) AS status_after_limit,
    status_after_limit AS status_after_stop, coalesce(d.status, e.checkpoint_status) AS status,
    coalesce(d.row_count, stored_count) AS row_count, ifnull(d.row_count, 0)::BIGINT AS visible_rows
FROM backfill_events e
LEFT JOIN backfill_decisions d USING (feed, org_id, season_year, tournament_id)
LEFT JOIN stored USING (feed, org_id, season_year, tournament_id)
WHERE e.eligible AND ifnull(e.checkpoint_status, '') NOT IN ('complete', 'failed')

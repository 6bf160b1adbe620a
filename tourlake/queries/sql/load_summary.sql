SELECT feed, org_id, season_year, count(tournament_id) AS scheduled, count(*) FILTER (e.eligible) AS eligible,
    count(*) FILTER (e.eligible AND ifnull(e.checkpoint_status, '') NOT IN ('complete', 'failed')) AS pending,
    count(*) FILTER (e.eligible) - pending AS skipped,
    count(*) FILTER (status = 'complete') AS completed, count(*) FILTER (status = 'failed') AS failed,
    count(*) FILTER (status = 'deferred') AS deferred, pending - count(status) AS unanswered,
    feed = 'primary' AND failed + deferred > 0 AS blocks_publish
FROM backfill_events e LEFT JOIN backfill_decisions USING (feed, org_id, season_year, tournament_id)
GROUP BY feed, org_id, season_year

SELECT league, c.season_year, event_id, event_name, status, row_count, response_id, reason,
    count(entry_no) AS visible_rows
FROM backfilled_league_checkpoints c
LEFT JOIN $WITH(league_competitors,
    raw_league_events=backfilled_raw_league_events, league_checkpoints=backfilled_league_checkpoints
) r ON (r.org_id, r.season_year, r.tournament_id) = (league, c.season_year, event_id)
GROUP BY ALL

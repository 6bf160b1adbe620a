SELECT dataset, org_id, season_year, count(*) AS records, max(day)::VARCHAR AS latest_day
FROM (
    SELECT 'players' AS dataset, org_id, season_year, event_end_date AS day FROM player_results
    UNION ALL SELECT 'teams', org_id, season_year, event_end_date FROM team_results
    UNION ALL SELECT 'summaries', org_id, season_year, latest_event_date FROM player_season_summary
    UNION ALL SELECT 'countries', '', '', NULL FROM player_countries
    UNION ALL SELECT 'freshness', org_id, season_year, make_timestamp(epoch_us(fetched_at))::DATE FROM raw_schedules
)
GROUP BY ALL

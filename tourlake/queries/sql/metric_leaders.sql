SELECT org_id, metric,
    row_number() OVER (
        PARTITION BY org_id, metric ORDER BY metric_value DESC, wins DESC, top_10s DESC, player_name, player_id
    )::INTEGER AS place,
    season_year, player_id, player_name, metric_value
FROM (SELECT *, unnest(['top_10s', 'wins']) AS metric, unnest([top_10s, wins]) AS metric_value
FROM player_season_summary)
JOIN (SELECT org_id, max(season_year) AS season_year FROM all_entries GROUP BY org_id) USING (org_id, season_year)
QUALIFY place <= 8

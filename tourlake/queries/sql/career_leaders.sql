SELECT org_id, metric,
    row_number() OVER (
        PARTITION BY org_id, metric ORDER BY metric_value DESC, wins DESC, top_10s DESC, player_name, player_id
    )::INTEGER AS place,
    player_id, player_name, metric_value, events_played
FROM (
    SELECT *, unnest(['wins', 'top_10s', 'events_played', 'top_10_rate']) AS metric,
        unnest([wins, top_10s, events_played, top_10_rate]) AS metric_value
    FROM player_totals
)
WHERE metric != 'top_10_rate' OR events_played >= 25
QUALIFY place <= 10

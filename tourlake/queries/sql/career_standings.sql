SELECT t.org_id, t.player_id,
    row_number() OVER (
        PARTITION BY t.org_id ORDER BY wins DESC, top_10s DESC, player_name, t.player_id)::INTEGER AS place,
    player_name, country, country_code, seasons_played, s.label AS seasons, events_played, wins, top_10s, cuts,
    top_10_rate, best_finish, avg_finish
FROM player_totals t
JOIN available_seasons s ON s.scope = 'player' AND s.org_id = t.org_id AND s.player_id IS NOT DISTINCT FROM t.player_id
LEFT JOIN player_countries c ON c.player_id = t.player_id

SELECT org_id, player_id, player_name, events_played, wins, top_10s, cuts, best_finish,
    max(event_end_date) OVER (PARTITION BY org_id, player_id) AS latest_event_date,
    rounds_logged, scoring_avg, avg_to_par, best_round, h.* EXCLUDE (org_id, player_id)
FROM player_totals JOIN player_history h USING (org_id, player_id) LEFT JOIN player_scoring USING (org_id, player_id)

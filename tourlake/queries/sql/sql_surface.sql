SELECT score_text, $SCORE(score_text) AS score_to_par, count(*) AS results,
    min(event_end_date) AS first_date, max(event_end_date) AS last_date
FROM primary_player_results
GROUP BY score_text

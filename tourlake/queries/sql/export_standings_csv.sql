WITH finishes AS (
    SELECT [org_id, player_id] AS whose,
        (20 * sum(finish_rank) + count(finish_rank)) // nullif(2 * count(finish_rank), 0) AS tenths
    FROM player_results GROUP BY ALL
)
SELECT $CELL(org_id) AS org_id, $CELL(player_name) AS player_name, $CELL(country) AS country, $CELL(seasons) AS seasons,
    concat(events_played) AS events_played, concat(wins) AS wins, concat(top_10s) AS top_10s, concat(cuts) AS cuts,
    printf('%.1f', (2000 * top_10s + events_played) // (2 * events_played) / 10) AS top_10_percent,
    concat(printf('%.1f', tenths / 10)) AS average_finish, concat(best_finish) AS best_finish
FROM career_standings JOIN finishes ON whose IS NOT DISTINCT FROM [org_id, player_id]

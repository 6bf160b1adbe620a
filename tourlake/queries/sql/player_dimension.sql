SELECT player_id, origin, min(player_name) AS player_name, count(DISTINCT player_name) AS name_count
FROM (
    SELECT player_id, player_name, 'individual' AS origin FROM player_results WHERE player_id IS NOT NULL
    UNION ALL
    SELECT player_id, player_name, 'team' FROM team_members ANTI JOIN player_results USING (player_id)
)
GROUP BY ALL

WITH players AS (
    SELECT org_id, season_year, tournament_id, count(*) AS listed, sum(rounds_logged)::BIGINT AS rounds,
        string_agg(concat(player_id, ':', finish_position, ':', b.total_strokes), '|' ORDER BY place) AS player_board
    FROM event_leaderboards b LEFT JOIN scorecards USING (org_id, season_year, tournament_id, player_id)
    GROUP BY ALL
), teams AS (
    SELECT org_id, season_year, tournament_id, count(*) AS listed,
        string_agg(concat(team_id, ':', finish_position, ':', team_name), '|' ORDER BY place) AS team_board
    FROM team_leaderboards GROUP BY ALL
)
SELECT org_id, season_year, tournament_id, h.tournament_name, h.event_end_date,
    purse, winners_share, fedex_points, format, cut_score, week_number,
    ifnull(players.listed, 0) AS player_rows, ifnull(teams.listed, 0) AS team_rows, ifnull(rounds, 0) AS round_rows,
    player_board, team_board
FROM event_catalog
LEFT JOIN season_timeline h USING (org_id, season_year, tournament_id)
LEFT JOIN players USING (org_id, season_year, tournament_id)
LEFT JOIN teams USING (org_id, season_year, tournament_id)

-- The lines of the three searched and sorted views over all seasons.
WITH found AS (
    SELECT * FROM career_standings WHERE contains(lower(player_name), 'an')
), boards AS (
    SELECT *, concat_ws('|', $CELL(org_id), $CELL(season_year), $CELL(tournament_id), $CELL(tournament_name),
        concat(event_end_date), entry_type, $CELL(entry_name), $CELL(finish_position), concat(score_to_par),
        $CELL(score_text), $CELL(country), concat(rounds_played), $CELL(player_status)) AS cells
    FROM entry_rows LEFT JOIN player_countries ON entry_type = 'individual' AND entry_id = player_id
    WHERE contains(lower(array_to_string(people, ' ')), 'van')
)
SELECT 'standings' AS view_name, $CELL(f.org_id) AS org_id,
    NULL::VARCHAR AS season_year, NULL::VARCHAR AS tournament_id, NULL::VARCHAR AS player_id,
    row_number() OVER (
        PARTITION BY f.org_id ORDER BY top_10_rate DESC, wins DESC, top_10s DESC, player_name, f.player_id
    )::INTEGER AS line_no,
    concat_ws('|', $CELL(f.org_id), $CELL(player_name), $CELL(country), $CELL(seasons), events_played, wins, top_10s,
        cuts, printf('%.1f', (2000 * top_10s + events_played) // (2 * events_played) / 10)) AS cells
FROM found f
UNION ALL
SELECT 'leaderboard', $CELL(org_id), $CELL(season_year), $CELL(tournament_id), NULL,
    row_number() OVER (
        PARTITION BY org_id, season_year, tournament_id
        ORDER BY score_to_par, if(entry_type = 'team', entry_id, entry_name),
            entry_id, finish_position, entry_name, cells
    )::INTEGER,
    cells
FROM boards
UNION ALL
SELECT 'history', $CELL(org_id), NULL, NULL, $CELL(player_id),
    row_number() OVER (
        PARTITION BY org_id, player_id ORDER BY event_end_date DESC, season_year, tournament_id, raw_id, entry_no
    )::INTEGER,
    concat_ws('|', $CELL(org_id), $CELL(player_id), $CELL(tournament_name), concat(event_end_date), $CELL(player_name),
        $CELL(finish_position), concat(score_to_par), concat(rounds_played))
FROM player_starts SEMI JOIN found USING (org_id, player_id)

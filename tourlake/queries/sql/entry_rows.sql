-- All entries, with the names of their people as a list.
SELECT org_id, season_year, tournament_id, org_id || '/' || season_year || '/' || tournament_id AS event_key,
    tournament_name, event_end_date, entry_type, entry_id, array_to_string(people, ' / ') AS entry_name,
    finish_position, finish_rank, score_text, score_to_par,
    CASE
        WHEN score_to_par = 0 THEN 'E'
        WHEN score_to_par IS NOT NULL THEN printf('%+d', score_to_par)
        WHEN score_text != '' THEN score_text
        ELSE '—'
    END AS score_label,
    people, rounds_played, player_status, ifnull(feed, 'primary') AS feed
FROM (
    SELECT *, 'individual' AS entry_type, player_id AS entry_id,
        CASE WHEN player_name IS NOT NULL THEN [player_name] END AS people
    FROM player_results
    UNION ALL BY NAME
    SELECT *, 'team' AS entry_type, team_id AS entry_id, $RANK(finish_position) AS finish_rank,
        [concat_ws(' ', m.given, m.family) FOR m IN members] AS people
    FROM team_sheets
)

-- Player results with the league entry number, which breaks ties.
SELECT 'primary' AS feed, * FROM primary_player_results
UNION ALL BY NAME
SELECT 'league' AS feed, *, '00000000-0000-0000-0000-000000000000' AS source_run_id FROM league_player_results

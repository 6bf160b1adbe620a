WITH checks(measure, amount) AS (
    SELECT * FROM quality_gate UNION ALL SELECT 'constraints', sum(violations)::BIGINT FROM constraint_counts
)
SELECT * FROM checks
UNION ALL SELECT 'published', (max(amount) = 0)::BIGINT FROM checks
UNION ALL SELECT 'players', count(*) FROM player_results
UNION ALL SELECT 'teams', count(*) FROM team_results
UNION ALL SELECT 'league_countries', count(*) FROM league_player_countries
UNION ALL SELECT 'directory', count(*) FROM player_directory
UNION ALL SELECT 'season_rows', count(*) FROM player_season_summary

SELECT player_rows, team_rows, latest_result_at, latest_schedule_at, latest_directory_at
FROM (SELECT count(*) AS player_rows, max(ingested_at) AS latest_result_at FROM player_results)
POSITIONAL JOIN (SELECT count(*) AS team_rows FROM team_results)
POSITIONAL JOIN (SELECT max(fetched_at) AS latest_schedule_at FROM raw_schedules)
POSITIONAL JOIN (SELECT max(ingested_at) AS latest_directory_at FROM raw_directory)

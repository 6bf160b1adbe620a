SELECT raw_results, raw_runs, raw_excluded, raw_schedules, checkpoints, checkpoints_complete, player_results,
    team_results, season_rows, players, tournaments, team_only_events, first_event, last_event, last_ingest,
    schedule_fetched, scheduled_events, round_records, courses, total_strokes
FROM (
    SELECT ifnull(sum(raw_rows), 0)::BIGINT AS raw_results, count(*) AS raw_runs, max(finished) AS last_ingest
    FROM ingestion_runs)
POSITIONAL JOIN (SELECT count(*) AS raw_excluded FROM unpublished_raw)
POSITIONAL JOIN (SELECT count(*) AS raw_schedules, max(fetched_at) AS schedule_fetched FROM raw_schedules)
POSITIONAL JOIN (SELECT count(*) AS scheduled_events FROM schedule_events)
POSITIONAL JOIN (
    SELECT count(*) AS checkpoints, count(*) FILTER (status = 'complete') AS checkpoints_complete
    FROM result_checkpoints)
POSITIONAL JOIN (
    SELECT count(*) AS player_results, count(DISTINCT player_id) AS players,
        count(DISTINCT (org_id, season_year, tournament_id)) AS tournaments,
        min(event_end_date) AS first_event, max(event_end_date) AS last_event
    FROM player_results)
POSITIONAL JOIN (SELECT count(*) AS team_results FROM team_results)
POSITIONAL JOIN (SELECT count(*) AS season_rows FROM player_season_summary)
POSITIONAL JOIN (SELECT count(*) AS team_only_events FROM event_catalog WHERE event_type = 'team')
POSITIONAL JOIN (
    SELECT count(*) AS round_records, count(DISTINCT course_name) AS courses, sum(strokes)::BIGINT AS total_strokes
    FROM round_results)

SELECT 'Player results missing a finish rank' AS check_name, count(*) - count(finish_rank) AS flagged,
    count(*) AS total FROM player_results
UNION ALL SELECT 'Player results missing a score to par', count(*) - count(score_to_par), count(*) FROM player_results
UNION ALL SELECT 'Player results with zero rounds recorded', count(*) - count(nullif(rounds_played, 0)), count(*)
    FROM player_results
UNION ALL SELECT 'Raw records excluded from analytics', count(u.raw_id), count(*)
    FROM raw_results r LEFT JOIN unpublished_raw u ON u.raw_id = r.raw_id
UNION ALL SELECT 'Checkpoints not marked complete', count(nullif(status, 'complete')), count(*) FROM result_checkpoints
UNION ALL SELECT 'Duplicate player rows per event', count(nullif(n, 1)), ifnull(sum(n), 0)::BIGINT
    FROM (SELECT count(*) AS n FROM player_results GROUP BY org_id, season_year, tournament_id, player_id)

SELECT scope, org_id, player_id, count(*)::INTEGER AS season_count,
    string_agg(season_year, ',' ORDER BY season_year DESC) AS seasons,
    CASE
        WHEN count(*) > 1 AND bool_and(regexp_full_match(season_year, '[0-9]{4}'))
            AND max(TRY_CAST(season_year AS INTEGER)) - min(TRY_CAST(season_year AS INTEGER)) + 1 = count(*)
        THEN min(season_year) || '–' || max(season_year)
        ELSE string_agg(season_year, ', ' ORDER BY season_year)
    END AS label
FROM (
    SELECT 'tour' AS scope, org_id, '' AS player_id, season_year FROM all_entries
    UNION
    SELECT 'player', org_id, player_id, season_year FROM player_results
)
GROUP BY ALL

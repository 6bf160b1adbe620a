WITH totals AS (
    SELECT side, org_id, season_year, entry_id AS player_id,
        first(entry_name ORDER BY event_end_date DESC, tournament_id, entry_name) AS latest_name,
        min(entry_name) AS first_name,
        count(*) AS starts,
        count(CASE WHEN finish_rank = 1 THEN 1 END) AS wins,
        count(CASE WHEN finish_rank <= 10 THEN 1 END) AS top_10s,
        count(CASE WHEN finish_position = 'CUT' THEN 1 END) AS cuts
    FROM (SELECT 'before' AS side, * FROM entry_rows UNION ALL SELECT 'after', * FROM corrected_entry_rows)
    WHERE entry_type = 'individual'
    GROUP BY ALL
), placed AS MATERIALIZED (
    SELECT *, rank() OVER (PARTITION BY side, org_id, season_year ORDER BY wins DESC, top_10s DESC)::INTEGER AS place
    FROM totals
)
SELECT coalesce(b.org_id, a.org_id) AS org_id, coalesce(b.season_year, a.season_year) AS season_year,
    coalesce(b.player_id, a.player_id) AS player_id, coalesce(b.latest_name, a.first_name) AS player_name,
    b.place AS place_before, a.place AS place_after,
    coalesce(b.starts, 0) AS events_played_before, coalesce(a.starts, 0) AS events_played_after,
    coalesce(b.wins, 0) AS wins_before, coalesce(a.wins, 0) AS wins_after,
    coalesce(b.top_10s, 0) AS top_10s_before, coalesce(a.top_10s, 0) AS top_10s_after,
    coalesce(b.cuts, 0) AS cuts_before, coalesce(a.cuts, 0) AS cuts_after
FROM (SELECT * FROM placed WHERE side = 'before') b
FULL JOIN (SELECT * FROM placed WHERE side = 'after') a
    ON a.org_id = b.org_id AND a.season_year = b.season_year AND a.player_id IS NOT DISTINCT FROM b.player_id
WHERE [b.starts, b.wins, b.top_10s, b.cuts] IS DISTINCT FROM [a.starts, a.wins, a.top_10s, a.cuts]

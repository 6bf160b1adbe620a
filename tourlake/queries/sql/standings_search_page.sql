SELECT org_id, place, player_id, player_name, events_played, wins, top_10s, top_10_rate,
    least(3, total_pages - 1) AS page, total_rows, total_pages
FROM (
    SELECT *, count(*) OVER (PARTITION BY org_id) AS total_rows, ceil(total_rows / 8)::INTEGER AS total_pages,
        row_number() OVER (
            PARTITION BY org_id ORDER BY top_10_rate DESC, wins DESC, top_10s DESC, player_name, player_id
        )::INTEGER AS place
    FROM player_totals WHERE contains(lower(player_name), 'an')
)
WHERE place BETWEEN page * 8 + 1 AND page * 8 + 8

SELECT player_id, flag_name AS country,
    nullif(upper(regexp_extract(flag_url, '/([A-Za-z]{2,3})\.png$', 1)), '') AS country_code
FROM league_competitors
WHERE player_id IS NOT NULL AND flag_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY player_id ORDER BY event_end_date DESC, org_id, season_year, tournament_id, entry_no) = 1

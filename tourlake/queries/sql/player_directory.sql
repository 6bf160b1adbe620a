SELECT person->>'id' AS player_id, person->>'displayName' AS display_name,
    nullif(trim(person->>'country', ' '), '') AS country,
    nullif(upper(trim(person->>'countryFlag', ' ')), '') AS country_code, ingested_at
FROM (SELECT *, $JSON(payload) AS person FROM latest_directory_snapshot)
QUALIFY raw_id = max(raw_id) OVER (PARTITION BY player_id)

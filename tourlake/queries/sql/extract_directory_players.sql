SELECT page_id, entry_no, source_run_id, reason, person->>'id' AS player_id, person->>'displayName' AS display_name,
    person->>'country' AS country, person->>'countryFlag' AS country_flag
FROM directory_entries

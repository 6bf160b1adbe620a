SELECT new.*, old.country AS previous_country,
    (SELECT amount = 1 FROM rebuild_analytics WHERE measure = 'published') AS published
FROM $WITH(player_directory, raw_directory=landed_raw_directory) new
LEFT JOIN player_directory old ON old.player_id IS NOT DISTINCT FROM new.player_id

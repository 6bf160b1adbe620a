SELECT * REPLACE (array_to_string([concat(m.id, ':', m.given, ':', m.family) FOR m IN members], '|') AS members)
FROM team_sheets

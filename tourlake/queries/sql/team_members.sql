SELECT DISTINCT m.id AS player_id, concat_ws(' ', m.given, m.family) AS player_name
FROM (SELECT unnest(members) AS m FROM team_sheets)
WHERE m.id != ''

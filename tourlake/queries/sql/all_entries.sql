SELECT * EXCLUDE (people, rounds_played, player_status, feed) FROM entry_rows

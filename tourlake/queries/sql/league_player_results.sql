SELECT * EXCLUDE (flag_name, flag_url) FROM league_competitors

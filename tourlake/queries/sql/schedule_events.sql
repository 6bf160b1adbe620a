SELECT * EXCLUDE (event) FROM schedule_listings

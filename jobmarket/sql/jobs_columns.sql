SELECT * EXCLUDE (collected_date, year_rule) FROM jobs

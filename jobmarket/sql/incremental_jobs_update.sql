SELECT * EXCLUDE (year_rule) FROM jobs

SELECT region, workplace_type, count(*) AS count FROM jobs GROUP BY region, workplace_type

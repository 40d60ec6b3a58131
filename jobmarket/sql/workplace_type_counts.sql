SELECT workplace_type, count(*) AS count FROM jobs GROUP BY workplace_type

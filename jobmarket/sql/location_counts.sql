SELECT region, municipality, count(*) AS count FROM jobs GROUP BY region, municipality

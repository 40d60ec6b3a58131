SELECT search_term, count(*) AS count FROM jobs GROUP BY search_term

SELECT CAST(row_number() OVER (ORDER BY count DESC, employer NULLS FIRST) AS INTEGER) AS rank, employer, count
FROM (SELECT employer, count(*) AS count FROM jobs GROUP BY employer)
ORDER BY rank LIMIT 20

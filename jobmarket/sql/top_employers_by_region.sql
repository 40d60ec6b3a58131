SELECT region, rank, employer, count FROM (
    SELECT region, employer, count,
        CAST(row_number() OVER (PARTITION BY region ORDER BY count DESC, employer NULLS FIRST) AS INTEGER) AS rank
    FROM (SELECT region, employer, count(*) AS count FROM jobs GROUP BY region, employer))
WHERE rank <= 5

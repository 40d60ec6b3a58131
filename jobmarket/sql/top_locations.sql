SELECT CAST(row_number() OVER (ORDER BY count DESC, region NULLS FIRST, municipality NULLS FIRST) AS INTEGER) AS rank,
    region, municipality, count
FROM (SELECT region, municipality, count(*) AS count FROM jobs GROUP BY region, municipality)
ORDER BY rank LIMIT 20

SELECT CAST(g.r AS INTEGER) AS rule,
    count(j.year_rule) AS decided,
    count(j.year_rule) FILTER (WHERE j.years_experience IS NULL) AS capped
FROM range(1, 11) AS g(r) LEFT JOIN jobs j ON j.year_rule = g.r
GROUP BY g.r

SELECT CAST(row_number() OVER (ORDER BY count DESC, skill) AS INTEGER) AS rank, skill, count
FROM (SELECT skill, count(*) AS count FROM job_skills GROUP BY skill)
ORDER BY rank LIMIT 20

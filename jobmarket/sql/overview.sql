WITH sc AS (SELECT skill, count(*) AS count FROM job_skills GROUP BY skill),
lc AS (SELECT region, municipality, count(*) AS count FROM jobs GROUP BY region, municipality)
SELECT 'totals' AS section, CAST(NULL AS INTEGER) AS rank, 'total_jobs' AS label, CAST(NULL AS VARCHAR) AS detail, (SELECT count(*) FROM jobs) AS value
UNION ALL SELECT 'totals', NULL, 'total_job_skill_rows', NULL, (SELECT count(*) FROM job_skills)
UNION ALL SELECT 'totals', NULL, 'total_unique_skills', NULL, (SELECT count(DISTINCT skill) FROM job_skills)
UNION ALL SELECT 'totals', NULL, 'total_locations', NULL, (SELECT count(*) FROM lc)
UNION ALL SELECT 'totals', NULL, 'total_employers', NULL, (SELECT count(*) FROM (SELECT DISTINCT employer FROM jobs))
UNION ALL SELECT 'workplace', NULL, workplace_type, NULL, count(*) FROM jobs GROUP BY workplace_type
UNION ALL SELECT 'years', NULL, CAST(years_experience AS VARCHAR), NULL, count(*) FROM jobs GROUP BY years_experience
UNION ALL SELECT * FROM (SELECT 'skills', CAST(row_number() OVER (ORDER BY count DESC, skill) AS INTEGER) AS rank, skill, NULL, count FROM sc ORDER BY rank LIMIT 20)
UNION ALL SELECT * FROM (SELECT 'locations', CAST(row_number() OVER (ORDER BY count DESC, region NULLS FIRST, municipality NULLS FIRST) AS INTEGER) AS rank,
    municipality, region, count FROM lc ORDER BY rank LIMIT 20)

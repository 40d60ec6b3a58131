SELECT 'place' AS level, region, municipality, count(*) AS count FROM jobs GROUP BY region, municipality
UNION ALL SELECT 'region', region, NULL, count(*) FROM jobs GROUP BY region
UNION ALL SELECT 'all', NULL, NULL, count(*) FROM jobs

SELECT 'total_jobs' AS check_name, count(*) AS row_count FROM jobs
UNION ALL SELECT 'missing_location', count(*) FROM jobs WHERE region IS NULL OR municipality IS NULL
UNION ALL SELECT 'remote_or_hybrid', count(*) FROM jobs WHERE workplace_type IN ('remote', 'hybrid')
UNION ALL SELECT 'high_experience', count(*) FROM jobs WHERE years_experience >= 10

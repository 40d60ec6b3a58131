WITH counts AS (
    SELECT 'jobs' AS name, count(*) AS row_count FROM jobs
    UNION ALL SELECT 'job_skills', count(*) FROM job_skills
    UNION ALL SELECT 'skill_counts', count(DISTINCT skill) FROM job_skills
    UNION ALL SELECT 'location_counts', count(*) FROM (SELECT DISTINCT region, municipality FROM jobs)
    UNION ALL SELECT 'workplace_type_counts', count(DISTINCT workplace_type) FROM jobs
    UNION ALL SELECT 'employer_counts', count(*) FROM (SELECT DISTINCT employer FROM jobs)
    UNION ALL SELECT 'experience_counts', count(*) FROM (SELECT DISTINCT experience_required FROM jobs)
    UNION ALL SELECT 'years_experience_counts', count(*) FROM (SELECT DISTINCT years_experience FROM jobs)
)
SELECT 'raw' AS zone, 'raw_jobs' AS name, (SELECT count(*) FROM raw_jobs) AS row_count
UNION ALL SELECT 'processed', name, row_count FROM counts
UNION ALL SELECT 'exports', name, row_count FROM counts
UNION ALL SELECT 'exports', 'run_summary', 1

SELECT 'job_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE job_id IS NULL) AS nulls, count(*) FILTER (WHERE job_id = '') AS empties FROM raw_jobs
UNION ALL
SELECT 'job_title' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE job_title IS NULL) AS nulls, count(*) FILTER (WHERE job_title = '') AS empties FROM raw_jobs
UNION ALL
SELECT 'employer' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE employer IS NULL) AS nulls, count(*) FILTER (WHERE employer = '') AS empties FROM raw_jobs
UNION ALL
SELECT 'publication_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE publication_date IS NULL) AS nulls, 0 AS empties FROM raw_jobs
UNION ALL
SELECT 'application_deadline' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE application_deadline IS NULL) AS nulls, 0 AS empties FROM raw_jobs
UNION ALL
SELECT 'municipality' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE municipality IS NULL) AS nulls, count(*) FILTER (WHERE municipality = '') AS empties FROM raw_jobs
UNION ALL
SELECT 'region' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE region IS NULL) AS nulls, count(*) FILTER (WHERE region = '') AS empties FROM raw_jobs
UNION ALL
SELECT 'category' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE category IS NULL) AS nulls, count(*) FILTER (WHERE category = '') AS empties FROM raw_jobs
UNION ALL
SELECT 'type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE type IS NULL) AS nulls, count(*) FILTER (WHERE type = '') AS empties FROM raw_jobs
UNION ALL
SELECT 'hours' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE hours IS NULL) AS nulls, count(*) FILTER (WHERE hours = '') AS empties FROM raw_jobs
UNION ALL
SELECT 'experience' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE experience IS NULL) AS nulls, 0 AS empties FROM raw_jobs
UNION ALL
SELECT 'number_of_vacancies' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE number_of_vacancies IS NULL) AS nulls, 0 AS empties FROM raw_jobs
UNION ALL
SELECT 'description' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE description IS NULL) AS nulls, count(*) FILTER (WHERE description = '') AS empties FROM raw_jobs
UNION ALL
SELECT 'search_term' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE search_term IS NULL) AS nulls, count(*) FILTER (WHERE search_term = '') AS empties FROM raw_jobs
UNION ALL
SELECT 'collected_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE collected_date IS NULL) AS nulls, 0 AS empties FROM raw_jobs

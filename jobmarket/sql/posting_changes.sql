WITH v AS (SELECT DISTINCT ON (job_id, collected_date) * FROM raw_jobs WHERE job_id IS NOT NULL AND job_id <> ''),
w AS (SELECT *, lag(collected_date) OVER (PARTITION BY job_id ORDER BY collected_date) AS previous_date FROM v)
SELECT w.job_id, w.collected_date, w.previous_date, list_filter([
    CASE WHEN w.job_title IS DISTINCT FROM p.job_title THEN 'job_title' END,
    CASE WHEN w.employer IS DISTINCT FROM p.employer THEN 'employer' END,
    CASE WHEN w.publication_date IS DISTINCT FROM p.publication_date THEN 'publication_date' END,
    CASE WHEN w.application_deadline IS DISTINCT FROM p.application_deadline THEN 'application_deadline' END,
    CASE WHEN w.municipality IS DISTINCT FROM p.municipality THEN 'municipality' END,
    CASE WHEN w.region IS DISTINCT FROM p.region THEN 'region' END,
    CASE WHEN w.category IS DISTINCT FROM p.category THEN 'category' END,
    CASE WHEN w.type IS DISTINCT FROM p.type THEN 'type' END,
    CASE WHEN w.hours IS DISTINCT FROM p.hours THEN 'hours' END,
    CASE WHEN w.experience IS DISTINCT FROM p.experience THEN 'experience' END,
    CASE WHEN w.number_of_vacancies IS DISTINCT FROM p.number_of_vacancies THEN 'number_of_vacancies' END,
    CASE WHEN w.description IS DISTINCT FROM p.description THEN 'description' END,
    CASE WHEN w.search_term IS DISTINCT FROM p.search_term THEN 'search_term' END], lambda x: x IS NOT NULL) AS changed
FROM w JOIN v p ON p.job_id = w.job_id AND p.collected_date = w.previous_date
WHERE len(changed) > 0

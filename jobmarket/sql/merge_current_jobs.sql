SELECT * EXCLUDE (rn) FROM (
    SELECT NULLIF(job_id, '') AS job_id, NULLIF(job_title, '') AS job_title, NULLIF(employer, '') AS employer,
        publication_date, application_deadline, NULLIF(municipality, '') AS municipality, NULLIF(region, '') AS region,
        NULLIF(category, '') AS category, NULLIF(type, '') AS type, NULLIF(hours, '') AS hours, experience, number_of_vacancies,
        NULLIF(description, '') AS description, NULLIF(search_term, '') AS search_term, collected_date,
        row_number() OVER (PARTITION BY NULLIF(job_id, '') ORDER BY collected_date DESC) AS rn
    FROM raw_jobs WHERE NULLIF(job_id, '') IS NOT NULL)
WHERE rn = 1

WITH runs AS (
    SELECT collected_date, row_number() OVER (ORDER BY collected_date) AS seq, lead(collected_date) OVER (ORDER BY collected_date) AS next_run
    FROM (SELECT DISTINCT collected_date FROM raw_jobs)),
cleaned AS (
    SELECT DISTINCT NULLIF(job_id, '') AS job_id, NULLIF(job_title, '') AS job_title, NULLIF(employer, '') AS employer,
        publication_date, application_deadline, NULLIF(municipality, '') AS municipality, NULLIF(region, '') AS region,
        NULLIF(category, '') AS category, NULLIF(type, '') AS type, NULLIF(hours, '') AS hours, experience, number_of_vacancies,
        NULLIF(description, '') AS description, NULLIF(search_term, '') AS search_term, collected_date
    FROM raw_jobs WHERE job_id <> ''),
numbered AS (
    SELECT *, seq - row_number() OVER (PARTITION BY job_id, job_title, employer, publication_date, application_deadline,
        municipality, region, category, type, hours, experience, number_of_vacancies, description, search_term ORDER BY seq) AS series
    FROM cleaned JOIN runs USING (collected_date))
SELECT job_id, job_title, employer, publication_date, application_deadline, municipality, region, category, type, hours,
    experience, number_of_vacancies, description, search_term, min(collected_date) AS valid_from,
    (SELECT next_run FROM runs WHERE runs.seq = max(numbered.seq)) AS valid_to, count(*) AS runs
FROM numbered GROUP BY job_id, job_title, employer, publication_date, application_deadline, municipality, region, category, type,
    hours, experience, number_of_vacancies, description, search_term, series

SELECT collected_date, count(*) AS row_count,
    count(DISTINCT row(job_id, job_title, employer, publication_date, application_deadline, municipality, region, category,
        type, hours, experience, number_of_vacancies, description, search_term, collected_date)) AS distinct_rows,
    count(DISTINCT NULLIF(job_id, '')) AS distinct_jobs,
    count(*) FILTER (WHERE NULLIF(job_id, '') IS NULL) AS null_id_rows
FROM raw_jobs GROUP BY collected_date

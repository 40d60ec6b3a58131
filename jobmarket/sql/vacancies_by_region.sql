SELECT NULLIF(region, '') AS region, count(*) AS postings, count(number_of_vacancies) AS stating_postings,
    CAST(COALESCE(sum(number_of_vacancies), 0) AS BIGINT) AS vacancies
FROM raw_jobs
GROUP BY NULLIF(region, '')

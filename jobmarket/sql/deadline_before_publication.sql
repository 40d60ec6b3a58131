SELECT NULLIF(job_id, '') AS job_id, collected_date, NULLIF(employer, '') AS employer, publication_date, application_deadline,
    CAST(date_diff('day', CAST(application_deadline AS DATE), CAST(publication_date AS DATE)) AS INTEGER) AS days_before
FROM raw_jobs
WHERE application_deadline < publication_date

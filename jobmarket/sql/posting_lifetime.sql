SELECT NULLIF(job_id, '') AS job_id, min(collected_date) AS first_seen, max(collected_date) AS last_seen,
    count(DISTINCT collected_date) AS runs
FROM raw_jobs WHERE NULLIF(job_id, '') IS NOT NULL GROUP BY 1

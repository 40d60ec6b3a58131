WITH runs AS (SELECT collected_date, lag(collected_date) OVER (ORDER BY collected_date) AS prev FROM (SELECT DISTINCT collected_date FROM raw_jobs)),
seen AS (SELECT DISTINCT NULLIF(job_id, '') AS job_id, collected_date FROM raw_jobs WHERE NULLIF(job_id, '') IS NOT NULL),
firsts AS (SELECT job_id, min(collected_date) AS first_date FROM seen GROUP BY job_id)
SELECT r.collected_date,
    (SELECT count(*) FROM raw_jobs x WHERE x.collected_date = r.collected_date) AS row_count,
    (SELECT count(*) FROM seen s WHERE s.collected_date = r.collected_date) AS postings,
    (SELECT count(*) FROM firsts f WHERE f.first_date = r.collected_date) AS new_postings,
    (SELECT count(*) FROM seen p WHERE p.collected_date = r.prev
        AND NOT EXISTS (SELECT 1 FROM seen c WHERE c.collected_date = r.collected_date AND c.job_id = p.job_id)) AS gone_postings
FROM runs r

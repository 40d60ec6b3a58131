SELECT NULLIF(type, '') AS type, NULLIF(hours, '') AS hours, count(*) AS count
FROM raw_jobs
GROUP BY NULLIF(type, ''), NULLIF(hours, '')

WITH sightings AS (
    SELECT job_id, collected_date FROM raw_jobs UNION SELECT job_id, collected_date FROM earlier_sightings),
runs AS (
    SELECT collected_date, row_number() OVER (ORDER BY collected_date) AS seq FROM (SELECT DISTINCT collected_date FROM sightings)),
returns AS (
    SELECT a.job_id, a.collected_date AS returned_at, a.seq, max(b.seq) AS last_seq
    FROM (SELECT * FROM sightings JOIN runs USING (collected_date)) a
    JOIN (SELECT * FROM sightings JOIN runs USING (collected_date)) b ON a.job_id = b.job_id AND b.seq < a.seq
    WHERE a.job_id <> '' GROUP BY ALL)
SELECT job_id, runs.collected_date AS last_seen, returned_at, returns.seq - last_seq - 1 AS missed_runs
FROM returns JOIN runs ON runs.seq = last_seq WHERE returns.seq > last_seq + 1

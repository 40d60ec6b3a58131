, pairs AS (SELECT DISTINCT run_id, job_id, term_rank FROM flat WHERE job_id IS NOT NULL)
SELECT a.run_id, a.term_rank AS term_a, b.term_rank AS term_b, count(*) AS shared_jobs
FROM pairs a JOIN pairs b ON a.run_id = b.run_id AND a.job_id = b.job_id AND a.term_rank < b.term_rank
GROUP BY a.run_id, a.term_rank, b.term_rank

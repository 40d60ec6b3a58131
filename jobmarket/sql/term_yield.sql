, found AS (
    SELECT run_id, term_rank, min(search_term) AS search_term, count(*) AS hits,
        count(DISTINCT job_id) + max(CASE WHEN job_id IS NULL THEN 1 ELSE 0 END) AS distinct_jobs
    FROM flat GROUP BY run_id, term_rank
), won AS (SELECT run_id, term_rank, count(*) AS won_jobs FROM firsts GROUP BY run_id, term_rank)
SELECT f.run_id, f.term_rank, f.search_term, f.hits, f.distinct_jobs, COALESCE(w.won_jobs, 0) AS won_jobs
FROM found f LEFT JOIN won w USING (run_id, term_rank)

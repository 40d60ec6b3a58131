WITH p AS (SELECT run_id, count(DISTINCT page_id) AS pages FROM search_pages GROUP BY run_id),
r AS (SELECT collected_date, count(*) AS raw_rows FROM raw_jobs GROUP BY collected_date)
SELECT c.run_id, c.status, c.collected_at, COALESCE(p.pages, 0) AS pages, COALESCE(r.raw_rows, 0) AS raw_rows,
    CASE WHEN c.status = 'completed' AND COALESCE(p.pages, 0) = 0 AND COALESCE(r.raw_rows, 0) = 0 THEN 'no_data'
         WHEN c.status = 'stopped' AND COALESCE(r.raw_rows, 0) > 0 THEN 'saved_but_stopped' END AS issue
FROM collection_runs c LEFT JOIN p USING (run_id) LEFT JOIN r ON r.collected_date = c.collected_at

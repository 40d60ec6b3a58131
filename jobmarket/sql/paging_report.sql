, landed AS (
    SELECT run_id, term_rank, min(search_term) AS search_term, count(DISTINCT page_offset) AS pages_landed
    FROM search_pages GROUP BY run_id, term_rank
), acc AS (
    SELECT run_id, term_rank, count(*) AS pages_accepted, sum(hits) AS hits_accepted, max(page_offset) AS last_offset
    FROM accepted GROUP BY run_id, term_rank
), nxt AS (
    SELECT l.run_id, l.term_rank, a.last_offset,
        COALESCE(a.last_offset + 100, 0) AS next_offset,
        (SELECT w.page_offset + 100 >= COALESCE(w.total, 0) FROM walk w
          WHERE w.run_id = l.run_id AND w.term_rank = l.term_rank AND w.page_offset = a.last_offset) AS by_total
    FROM landed l LEFT JOIN acc a USING (run_id, term_rank)
)
SELECT l.run_id, l.term_rank, l.search_term, l.pages_landed,
    COALESCE(a.pages_accepted, 0) AS pages_accepted, COALESCE(a.hits_accepted, 0) AS hits_accepted,
    CASE
        WHEN n.by_total THEN 'total'
        WHEN p.page_id IS NULL THEN 'gap'
        WHEN p.status <> 200 THEN 'status'
        WHEN NOT p.is_object THEN 'malformed'
        ELSE 'empty'
    END AS stop_reason
FROM landed l
LEFT JOIN acc a USING (run_id, term_rank)
JOIN nxt n USING (run_id, term_rank)
LEFT JOIN one_page p ON p.run_id = l.run_id AND p.term_rank = l.term_rank AND p.page_offset = n.next_offset

SELECT DISTINCT page_id, run_id, term_rank, page_offset, status, fetched_at,
    CASE WHEN status <> 200 THEN 'status' ELSE 'malformed' END AS reason
FROM (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object FROM search_pages)
WHERE status <> 200 OR NOT is_object

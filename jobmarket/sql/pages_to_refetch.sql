WITH readable AS (
    SELECT run_id, term_rank, page_offset,
        CASE WHEN json_type(body, '$.total.value') IN ('UBIGINT', 'BIGINT') THEN (body ->> '$.total.value')::BIGINT END AS total,
        coalesce(json_array_length(body, '$.hits'), 0) AS hits
    FROM search_pages WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
totals AS (SELECT run_id, term_rank, greatest(coalesce(max(total), 0), 0) AS total FROM readable GROUP BY run_id, term_rank),
wanted AS (
    SELECT run_id, term_rank, search_term, unnest(range(0, coalesce(total, 1), 100)) AS wanted_offset
    FROM (SELECT DISTINCT run_id FROM search_pages) CROSS JOIN (SELECT DISTINCT * FROM search_terms)
    LEFT JOIN totals USING (run_id, term_rank)),
missing AS (
    SELECT *, wanted_offset - 100 * row_number() OVER (PARTITION BY run_id, term_rank ORDER BY wanted_offset) AS series FROM wanted w
    WHERE NOT EXISTS (SELECT 1 FROM readable p
        WHERE p.run_id = w.run_id AND p.term_rank = w.term_rank AND p.page_offset = w.wanted_offset AND p.hits > 0))
SELECT run_id, term_rank, any_value(search_term) AS search_term, min(wanted_offset) AS first_offset, max(wanted_offset) AS last_offset, count(*) AS pages
FROM missing GROUP BY run_id, term_rank, series

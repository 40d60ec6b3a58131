-- Paging rules in DuckDB, walked in offset order with window functions.
outline AS (
    SELECT page_id, run_id, term_rank, search_term, page_offset, status, fetched_at,
        CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object, body
    FROM search_pages
), facts AS (
    SELECT * EXCLUDE (body),
        CASE WHEN is_object AND json_type(body, '$.hits') = 'ARRAY' THEN CAST(json_array_length(body, '$.hits') AS INTEGER) END AS hits,
        CASE WHEN is_object THEN TRY_CAST(json_extract(body, '$.total.value') AS BIGINT) END AS total
    FROM outline
), one_page AS (
    SELECT * EXCLUDE (rn), status = 200 AND is_object AND COALESCE(hits, 0) > 0 AS good FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, term_rank, page_offset ORDER BY fetched_at, page_id) AS rn
        FROM facts WHERE page_offset >= 0 AND page_offset % 100 = 0)
    WHERE rn = 1
), walk AS (
    SELECT *,
        row_number() OVER w - 1 AS idx,
        bool_and(good) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS all_good,
        COALESCE(bool_or(good AND page_offset + 100 >= COALESCE(total, 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS stopped
    FROM one_page
    WINDOW w AS (PARTITION BY run_id, term_rank ORDER BY page_offset)
), accepted AS (
    SELECT run_id, term_rank, search_term, page_offset, page_id, hits, total
    FROM walk WHERE all_good AND NOT stopped AND page_offset = idx * 100
)

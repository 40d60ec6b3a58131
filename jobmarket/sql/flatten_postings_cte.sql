-- Hits of accepted pages, flattened (needs the accepted CTE).
bodies AS (
    SELECT DISTINCT ON (s.page_id) s.run_id, s.term_rank, s.page_offset, s.search_term, s.body
    FROM search_pages s JOIN accepted a ON a.page_id = s.page_id
), hit_rows AS (
    SELECT run_id, term_rank, page_offset, search_term,
        unnest(json_extract(body, '$.hits[*]')) AS h,
        unnest(generate_series(0, CAST(json_array_length(body, '$.hits') AS BIGINT) - 1)) AS pos
    FROM bodies
), flat AS (
    SELECT run_id, term_rank, page_offset, CAST(pos AS INTEGER) AS pos, search_term,
        NULLIF(json_extract_string(h, '$.id'), '') AS job_id,
        NULLIF(json_extract_string(h, '$.headline'), '') AS job_title,
        NULLIF(json_extract_string(h, '$.employer.name'), '') AS employer,
        CASE WHEN regexp_full_match(json_extract_string(h, '$.publication_date'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
             THEN try_strptime(json_extract_string(h, '$.publication_date'), '%Y-%m-%dT%H:%M:%S') END AS publication_date,
        CASE WHEN regexp_full_match(json_extract_string(h, '$.application_deadline'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
             THEN try_strptime(json_extract_string(h, '$.application_deadline'), '%Y-%m-%dT%H:%M:%S') END AS application_deadline,
        NULLIF(json_extract_string(h, '$.workplace_address.municipality'), '') AS municipality,
        NULLIF(json_extract_string(h, '$.workplace_address.region'), '') AS region,
        NULLIF(json_extract_string(h, '$.occupation.label'), '') AS category,
        NULLIF(json_extract_string(h, '$.employment_type.label'), '') AS type,
        NULLIF(json_extract_string(h, '$.working_hours_type.label'), '') AS hours,
        TRY_CAST(json_extract(h, '$.experience_required') AS BOOLEAN) AS experience,
        TRY_CAST(json_extract(h, '$.number_of_vacancies') AS INTEGER) AS number_of_vacancies,
        NULLIF(json_extract_string(h, '$.description.text'), '') AS description
    FROM hit_rows
), firsts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, job_id ORDER BY term_rank, page_offset, pos) AS rn FROM flat)
    WHERE rn = 1
), collected AS (
    SELECT f.job_id, f.job_title, f.employer, f.publication_date, f.application_deadline, f.municipality, f.region,
        f.category, f.type, f.hours, f.experience, f.number_of_vacancies, f.description, f.search_term,
        r.collected_at AS collected_date
    FROM firsts f JOIN collection_runs r ON r.run_id = f.run_id
    WHERE r.status = 'completed'
)

-- The jobs table in DuckDB: one row per raw_jobs row with the three derived features,
-- plus collected_date and the number of the years rule that decided (for rule reports).
-- Word edges are spelled out as "not a letter, number or _" because RE2 has no lookbehind;
-- whitespace is [\t-\r\x1c-\x1f\x85\p{Z}] and digits are \p{Nd}, as in the Spark operators.
WITH src AS (
    SELECT
        NULLIF(job_id, '') AS job_id,
        NULLIF(job_title, '') AS job_title,
        NULLIF(employer, '') AS employer,
        publication_date,
        NULLIF(municipality, '') AS municipality,
        NULLIF(region, '') AS region,
        NULLIF(search_term, '') AS search_term,
        experience,
        collected_date,
        lower(NULLIF(description, '')) AS t
    FROM raw_jobs
), caught AS (
    SELECT
        *,
        COALESCE(
            NULLIF(regexp_extract(t, 'minst[\t-\r\x1c-\x1f\x85\p{Z}]+(\p{Nd}+)[\t-\r\x1c-\x1f\x85\p{Z}]+års erfarenhet', 1), ''),
            NULLIF(regexp_extract(t, 'minst[\t-\r\x1c-\x1f\x85\p{Z}]+(\p{Nd}+)[\t-\r\x1c-\x1f\x85\p{Z}]+år', 1), ''),
            NULLIF(regexp_extract(t, '(\p{Nd}+)[\t-\r\x1c-\x1f\x85\p{Z}]*\+[\t-\r\x1c-\x1f\x85\p{Z}]*(?:års erfarenhet|years)', 1), ''),
            NULLIF(regexp_extract(t, '(\p{Nd}+)[\t-\r\x1c-\x1f\x85\p{Z}]+(?:års erfarenhet|år erfarenhet)', 1), ''),
            NULLIF(regexp_extract(t, '(\p{Nd}+)[\t-\r\x1c-\x1f\x85\p{Z}]+års[\t-\r\x1c-\x1f\x85\p{Z}]+relevant[\t-\r\x1c-\x1f\x85\p{Z}]+erfarenhet', 1), ''),
            NULLIF(regexp_extract(t, '(\p{Nd}+)[\t-\r\x1c-\x1f\x85\p{Z}]+års[\t-\r\x1c-\x1f\x85\p{Z}]+arbetslivserfarenhet', 1), ''),
            NULLIF(regexp_extract(t, '(\p{Nd}+)[\t-\r\x1c-\x1f\x85\p{Z}]+år[\t-\r\x1c-\x1f\x85\p{Z}]+inom', 1), ''),
            NULLIF(regexp_extract(t, 'at least[\t-\r\x1c-\x1f\x85\p{Z}]+(\p{Nd}+)[\t-\r\x1c-\x1f\x85\p{Z}]+years', 1), ''),
            NULLIF(regexp_extract(t, 'minimum[\t-\r\x1c-\x1f\x85\p{Z}]+(\p{Nd}+)[\t-\r\x1c-\x1f\x85\p{Z}]+years', 1), ''),
            NULLIF(regexp_extract(t, '(\p{Nd}+)[\t-\r\x1c-\x1f\x85\p{Z}]+years(?: of)? experience', 1), '')
        ) AS ycap
    FROM src
), valued AS (
    SELECT
        *,
        TRY_CAST(translate(ycap, '０１２３４５６７８９٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹०१२३४५६७८९',
                                 '0123456789012345678901234567890123456789') AS DECIMAL(38, 0)) AS yval
    FROM caught
)
SELECT
    job_id,
    job_title,
    employer,
    municipality,
    region,
    publication_date,
    search_term,
    experience AS experience_required,
    list_filter([
        CASE WHEN regexp_matches(t, '(?:^|[^\p{L}\p{N}_])python(?:$|[^\p{L}\p{N}_])') THEN 'python' END,
        CASE WHEN regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:sql|sql server|mysql|postgresql|postgres)(?:$|[^\p{L}\p{N}_])') THEN 'sql' END,
        CASE WHEN regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:pyspark|py spark)(?:$|[^\p{L}\p{N}_])') THEN 'pyspark' END,
        CASE WHEN regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:spark|apache spark)(?:$|[^\p{L}\p{N}_])') THEN 'spark' END,
        CASE WHEN regexp_matches(t, '(?:^|[^\p{L}\p{N}_])databricks(?:$|[^\p{L}\p{N}_])') THEN 'databricks' END,
        CASE WHEN regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:airflow|apache airflow)(?:$|[^\p{L}\p{N}_])') THEN 'airflow' END,
        CASE WHEN regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:azure|microsoft azure)(?:$|[^\p{L}\p{N}_])') THEN 'azure' END,
        CASE WHEN regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:aws|amazon web services)(?:$|[^\p{L}\p{N}_])') THEN 'aws' END,
        CASE WHEN regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:gcp|google cloud|google cloud platform)(?:$|[^\p{L}\p{N}_])') THEN 'gcp' END,
        CASE WHEN regexp_matches(t, '(?:^|[^\p{L}\p{N}_])snowflake(?:$|[^\p{L}\p{N}_])') THEN 'snowflake' END,
        CASE WHEN regexp_matches(t, '(?:^|[^\p{L}\p{N}_])dbt(?:$|[^\p{L}\p{N}_])') THEN 'dbt' END,
        CASE WHEN regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:power bi|powerbi|power-bi)(?:$|[^\p{L}\p{N}_])') THEN 'power bi' END
    ], lambda x: x IS NOT NULL) AS skills,
    CASE
        WHEN t IS NULL THEN 'unknown'
        WHEN regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:hybrid|hybridarbete|hybrid work)(?:$|[^\p{L}\p{N}_])') THEN 'hybrid'
        WHEN regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:distans|remote|remote work|arbeta hemifrån|hemarbete)(?:$|[^\p{L}\p{N}_])') THEN 'remote'
        ELSE 'not_specified'
    END AS workplace_type,
    CASE WHEN yval <= 20 THEN CAST(yval AS INTEGER) END AS years_experience,
    collected_date,
    CASE
        WHEN regexp_matches(t, 'minst[\t-\r\x1c-\x1f\x85\p{Z}]+(\p{Nd}+)[\t-\r\x1c-\x1f\x85\p{Z}]+års erfarenhet') THEN 1
        WHEN regexp_matches(t, 'minst[\t-\r\x1c-\x1f\x85\p{Z}]+(\p{Nd}+)[\t-\r\x1c-\x1f\x85\p{Z}]+år') THEN 2
        WHEN regexp_matches(t, '(\p{Nd}+)[\t-\r\x1c-\x1f\x85\p{Z}]*\+[\t-\r\x1c-\x1f\x85\p{Z}]*(?:års erfarenhet|years)') THEN 3
        WHEN regexp_matches(t, '(\p{Nd}+)[\t-\r\x1c-\x1f\x85\p{Z}]+(?:års erfarenhet|år erfarenhet)') THEN 4
        WHEN regexp_matches(t, '(\p{Nd}+)[\t-\r\x1c-\x1f\x85\p{Z}]+års[\t-\r\x1c-\x1f\x85\p{Z}]+relevant[\t-\r\x1c-\x1f\x85\p{Z}]+erfarenhet') THEN 5
        WHEN regexp_matches(t, '(\p{Nd}+)[\t-\r\x1c-\x1f\x85\p{Z}]+års[\t-\r\x1c-\x1f\x85\p{Z}]+arbetslivserfarenhet') THEN 6
        WHEN regexp_matches(t, '(\p{Nd}+)[\t-\r\x1c-\x1f\x85\p{Z}]+år[\t-\r\x1c-\x1f\x85\p{Z}]+inom') THEN 7
        WHEN regexp_matches(t, 'at least[\t-\r\x1c-\x1f\x85\p{Z}]+(\p{Nd}+)[\t-\r\x1c-\x1f\x85\p{Z}]+years') THEN 8
        WHEN regexp_matches(t, 'minimum[\t-\r\x1c-\x1f\x85\p{Z}]+(\p{Nd}+)[\t-\r\x1c-\x1f\x85\p{Z}]+years') THEN 9
        WHEN regexp_matches(t, '(\p{Nd}+)[\t-\r\x1c-\x1f\x85\p{Z}]+years(?: of)? experience') THEN 10
    END AS year_rule
FROM valued

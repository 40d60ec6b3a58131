-- Postings per listed phrase of the skill dictionary, long forms included, each phrase on its own.
WITH texts AS (SELECT lower(NULLIF(description, '')) AS t FROM raw_jobs)
SELECT 'python' AS skill, 'python' AS phrase, count(*) FILTER (WHERE regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:python)(?:$|[^\p{L}\p{N}_])')) AS postings FROM texts
UNION ALL SELECT 'sql' AS skill, 'sql' AS phrase, count(*) FILTER (WHERE regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:sql)(?:$|[^\p{L}\p{N}_])')) AS postings FROM texts
UNION ALL SELECT 'sql' AS skill, 'sql server' AS phrase, count(*) FILTER (WHERE regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:sql server)(?:$|[^\p{L}\p{N}_])')) AS postings FROM texts
UNION ALL SELECT 'sql' AS skill, 'mysql' AS phrase, count(*) FILTER (WHERE regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:mysql)(?:$|[^\p{L}\p{N}_])')) AS postings FROM texts
UNION ALL SELECT 'sql' AS skill, 'postgresql' AS phrase, count(*) FILTER (WHERE regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:postgresql)(?:$|[^\p{L}\p{N}_])')) AS postings FROM texts
UNION ALL SELECT 'sql' AS skill, 'postgres' AS phrase, count(*) FILTER (WHERE regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:postgres)(?:$|[^\p{L}\p{N}_])')) AS postings FROM texts
UNION ALL SELECT 'pyspark' AS skill, 'pyspark' AS phrase, count(*) FILTER (WHERE regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:pyspark)(?:$|[^\p{L}\p{N}_])')) AS postings FROM texts
UNION ALL SELECT 'pyspark' AS skill, 'py spark' AS phrase, count(*) FILTER (WHERE regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:py spark)(?:$|[^\p{L}\p{N}_])')) AS postings FROM texts
UNION ALL SELECT 'spark' AS skill, 'spark' AS phrase, count(*) FILTER (WHERE regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:spark)(?:$|[^\p{L}\p{N}_])')) AS postings FROM texts
UNION ALL SELECT 'spark' AS skill, 'apache spark' AS phrase, count(*) FILTER (WHERE regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:apache spark)(?:$|[^\p{L}\p{N}_])')) AS postings FROM texts
UNION ALL SELECT 'databricks' AS skill, 'databricks' AS phrase, count(*) FILTER (WHERE regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:databricks)(?:$|[^\p{L}\p{N}_])')) AS postings FROM texts
UNION ALL SELECT 'airflow' AS skill, 'airflow' AS phrase, count(*) FILTER (WHERE regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:airflow)(?:$|[^\p{L}\p{N}_])')) AS postings FROM texts
UNION ALL SELECT 'airflow' AS skill, 'apache airflow' AS phrase, count(*) FILTER (WHERE regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:apache airflow)(?:$|[^\p{L}\p{N}_])')) AS postings FROM texts
UNION ALL SELECT 'azure' AS skill, 'azure' AS phrase, count(*) FILTER (WHERE regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:azure)(?:$|[^\p{L}\p{N}_])')) AS postings FROM texts
UNION ALL SELECT 'azure' AS skill, 'microsoft azure' AS phrase, count(*) FILTER (WHERE regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:microsoft azure)(?:$|[^\p{L}\p{N}_])')) AS postings FROM texts
UNION ALL SELECT 'aws' AS skill, 'aws' AS phrase, count(*) FILTER (WHERE regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:aws)(?:$|[^\p{L}\p{N}_])')) AS postings FROM texts
UNION ALL SELECT 'aws' AS skill, 'amazon web services' AS phrase, count(*) FILTER (WHERE regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:amazon web services)(?:$|[^\p{L}\p{N}_])')) AS postings FROM texts
UNION ALL SELECT 'gcp' AS skill, 'gcp' AS phrase, count(*) FILTER (WHERE regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:gcp)(?:$|[^\p{L}\p{N}_])')) AS postings FROM texts
UNION ALL SELECT 'gcp' AS skill, 'google cloud' AS phrase, count(*) FILTER (WHERE regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:google cloud)(?:$|[^\p{L}\p{N}_])')) AS postings FROM texts
UNION ALL SELECT 'gcp' AS skill, 'google cloud platform' AS phrase, count(*) FILTER (WHERE regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:google cloud platform)(?:$|[^\p{L}\p{N}_])')) AS postings FROM texts
UNION ALL SELECT 'snowflake' AS skill, 'snowflake' AS phrase, count(*) FILTER (WHERE regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:snowflake)(?:$|[^\p{L}\p{N}_])')) AS postings FROM texts
UNION ALL SELECT 'dbt' AS skill, 'dbt' AS phrase, count(*) FILTER (WHERE regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:dbt)(?:$|[^\p{L}\p{N}_])')) AS postings FROM texts
UNION ALL SELECT 'power bi' AS skill, 'power bi' AS phrase, count(*) FILTER (WHERE regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:power bi)(?:$|[^\p{L}\p{N}_])')) AS postings FROM texts
UNION ALL SELECT 'power bi' AS skill, 'powerbi' AS phrase, count(*) FILTER (WHERE regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:powerbi)(?:$|[^\p{L}\p{N}_])')) AS postings FROM texts
UNION ALL SELECT 'power bi' AS skill, 'power-bi' AS phrase, count(*) FILTER (WHERE regexp_matches(t, '(?:^|[^\p{L}\p{N}_])(?:power-bi)(?:$|[^\p{L}\p{N}_])')) AS postings FROM texts

"""DataFrame operators: deduplication, the jobs table, counts, rankings, segments,
quality checks and history views."""

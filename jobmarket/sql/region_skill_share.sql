WITH r AS (SELECT region, count(*) AS region_postings FROM jobs GROUP BY region),
s AS (SELECT region, skill, count(*) AS postings FROM (SELECT region, unnest(skills) AS skill FROM jobs) GROUP BY region, skill)
SELECT s.region, s.skill, s.postings, r.region_postings, CAST(s.postings AS DOUBLE) / r.region_postings AS share
FROM s JOIN r ON s.region IS NOT DISTINCT FROM r.region

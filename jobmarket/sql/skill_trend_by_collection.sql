WITH r AS (SELECT collected_date, count(*) AS run_postings FROM jobs GROUP BY collected_date),
s AS (SELECT collected_date, skill, count(*) AS count FROM (SELECT collected_date, unnest(skills) AS skill FROM jobs) GROUP BY collected_date, skill)
SELECT s.collected_date, s.skill, s.count, r.run_postings FROM s JOIN r USING (collected_date)

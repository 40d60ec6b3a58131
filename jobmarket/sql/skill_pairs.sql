WITH each AS (SELECT skill, count(*) AS n FROM job_skills GROUP BY skill)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings, any_value(ea.n) AS postings_a, any_value(eb.n) AS postings_b,
    count(*)::DOUBLE * (SELECT count(*) FROM jobs) / (any_value(ea.n) * any_value(eb.n)) AS lift
FROM job_skills a JOIN job_skills b ON a.job_id = b.job_id AND a.skill < b.skill
JOIN each ea ON ea.skill = a.skill JOIN each eb ON eb.skill = b.skill
GROUP BY a.skill, b.skill

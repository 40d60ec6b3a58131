SELECT skill, count(*) AS count FROM job_skills GROUP BY skill

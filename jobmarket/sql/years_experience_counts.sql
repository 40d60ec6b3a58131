SELECT years_experience, count(*) AS count FROM jobs GROUP BY years_experience

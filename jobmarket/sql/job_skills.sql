SELECT job_id, skill FROM job_skills

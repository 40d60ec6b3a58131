SELECT job_id, collected_date, skills FROM jobs

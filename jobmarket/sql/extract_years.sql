SELECT job_id, collected_date, years_experience FROM jobs

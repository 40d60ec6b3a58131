SELECT job_id, collected_date, workplace_type FROM jobs

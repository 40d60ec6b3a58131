SELECT job_id, job_title, employer, years_experience FROM jobs WHERE years_experience >= 10

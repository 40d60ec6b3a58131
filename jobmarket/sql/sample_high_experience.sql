SELECT job_id, job_title, employer, years_experience FROM jobs WHERE years_experience >= 10
ORDER BY job_id NULLS FIRST, job_title NULLS FIRST, employer NULLS FIRST, years_experience NULLS FIRST
LIMIT 30

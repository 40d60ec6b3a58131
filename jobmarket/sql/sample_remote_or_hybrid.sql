SELECT job_id, job_title, employer, municipality, region, workplace_type, experience_required
FROM jobs WHERE workplace_type IN ('remote', 'hybrid')
ORDER BY job_id NULLS FIRST, job_title NULLS FIRST, employer NULLS FIRST, municipality NULLS FIRST,
    region NULLS FIRST, workplace_type NULLS FIRST, experience_required NULLS FIRST
LIMIT 30

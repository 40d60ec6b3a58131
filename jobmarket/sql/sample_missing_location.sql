SELECT job_id, job_title, employer, region, municipality, workplace_type, experience_required
FROM jobs WHERE region IS NULL OR municipality IS NULL
ORDER BY job_id NULLS FIRST, job_title NULLS FIRST, employer NULLS FIRST, region NULLS FIRST,
    municipality NULLS FIRST, workplace_type NULLS FIRST, experience_required NULLS FIRST
LIMIT 20

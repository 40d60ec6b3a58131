SELECT job_id, job_title, employer, region, municipality, workplace_type, experience_required
FROM jobs WHERE region IS NULL OR municipality IS NULL

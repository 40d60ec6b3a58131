SELECT job_id, job_title, employer, municipality, region, workplace_type, experience_required
FROM jobs WHERE workplace_type IN ('remote', 'hybrid')

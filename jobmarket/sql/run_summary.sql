SELECT
    (SELECT count(*) FROM jobs) AS total_jobs,
    (SELECT count(*) FROM job_skills) AS total_job_skill_rows,
    (SELECT count(DISTINCT skill) FROM job_skills) AS total_unique_skills,
    (SELECT count(*) FROM (SELECT DISTINCT region, municipality FROM jobs)) AS total_locations,
    (SELECT count(*) FROM (SELECT DISTINCT employer FROM jobs)) AS total_employers

SELECT experience_required, count(*) AS count FROM jobs GROUP BY experience_required

SELECT employer, skill, count(*) AS count
FROM (SELECT employer, unnest(skills) AS skill FROM jobs) GROUP BY employer, skill

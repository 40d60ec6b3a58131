SELECT search_term, skill, count(*) AS count
FROM (SELECT search_term, unnest(skills) AS skill FROM jobs)
GROUP BY search_term, skill

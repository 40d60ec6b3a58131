SELECT region, municipality, search_term, workplace_type, years_experience, skill, count(*) AS count
FROM (SELECT region, municipality, search_term, workplace_type, years_experience, unnest(skills) AS skill FROM jobs)
GROUP BY region, municipality, search_term, workplace_type, years_experience, skill

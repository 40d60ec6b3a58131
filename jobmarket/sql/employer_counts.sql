SELECT employer, count(*) AS count FROM jobs GROUP BY employer

SELECT normal_name, list_sort(list(DISTINCT employer)) AS spellings, count(*) AS postings
FROM (SELECT lower(regexp_replace(employer, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS normal_name, employer
      FROM jobs WHERE employer IS NOT NULL)
GROUP BY normal_name HAVING count(DISTINCT employer) >= 2

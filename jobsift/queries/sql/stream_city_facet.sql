SELECT lower(city) AS city_key, count(*) FILTER (at_start) AS initial_count,
       count(*) FILTER (NOT at_start) AS doc_count
FROM (SELECT city, true AS at_start FROM jobs UNION ALL SELECT city, false FROM {{remaining_jobs}})
WHERE city <> ''
GROUP BY lower(city)

SELECT lower(city) AS city_key, count(DISTINCT log_id) AS request_count,
       count(DISTINCT visitor_id) AS visitor_count, count(id) AS job_count,
       visitor_count / nullif(job_count, 0) AS visitors_per_job,
       bool_or(lower(city) IN (SELECT lower(city) FROM {{list_cities}})) AS in_city_list
FROM (SELECT city, log_id, visitor_id FROM search_log
      UNION ALL BY NAME SELECT city, id FROM jobs WHERE NOT is_synthetic)
WHERE city <> ''
GROUP BY lower(city)

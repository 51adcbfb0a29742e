SELECT city_key, salary_floor,
       count(id) FILTER (normalized_salary_max_annual >= salary_floor) AS reaching_jobs,
       count(id) FILTER (NOT has_salary_data) AS unsalaried_jobs,
       reaching_jobs + unsalaried_jobs AS shown_jobs
FROM (SELECT *, unnest([40000, 60000, 80000, 100000, 150000]) AS salary_floor
      FROM (FROM {{scoped_jobs}} UNION ALL BY NAME SELECT '' AS city_key))
GROUP BY city_key, salary_floor

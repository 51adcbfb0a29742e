WITH real AS (FROM {{annualized: jobs}} WHERE NOT is_synthetic)
SELECT c.id AS company_id, c.name AS company_name, count(j.id) AS job_count,
       count(*) FILTER (remote_allowed) AS remote_jobs,
       count(*) FILTER (has_salary_data) AS salaried_jobs,
       count(DISTINCT nullif(lower(j.city), '')) AS city_count,
       avg(normalized_salary_max_annual) AS mean_annual_max, max(listed_at) AS last_listed_at,
       (SELECT skill_name FROM real r JOIN job_skills ON job_id = r.id WHERE r.company_id = c.id
        GROUP BY skill_name ORDER BY count(*) DESC, skill_name LIMIT 1) AS top_skill
FROM companies c LEFT JOIN real j ON j.company_id = c.id
GROUP BY c.id, c.name

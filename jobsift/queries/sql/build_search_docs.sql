SELECT j.id, {{rewrite: j.title}} AS title, coalesce(s.skills, []) AS skills,
       coalesce(c.name, '') AS company_name, {{rewrite: j.description}} AS description,
       j.city, j.state, j.country, work_type, remote_allowed,
       j.raw_salary_min::TEXT::DOUBLE AS raw_salary_min,
       j.raw_salary_max::TEXT::DOUBLE AS raw_salary_max,
       j.raw_salary_median::TEXT::DOUBLE AS raw_salary_median, raw_pay_period,
       j.normalized_salary_min_annual::TEXT::DOUBLE AS normalized_salary_min_annual,
       j.normalized_salary_max_annual::TEXT::DOUBLE AS normalized_salary_max_annual,
       has_salary_data, {{millis: listed_at}} AS listed_at_timestamp,
       j.title AS display_title, coalesce(j.description, '') AS display_description
FROM {{annualized: jobs}} j
LEFT JOIN companies c ON c.id = j.company_id
LEFT JOIN (SELECT job_id, list({{rewrite: skill_name}} ORDER BY skill_name) AS skills
           FROM job_skills GROUP BY job_id) s ON s.job_id = j.id

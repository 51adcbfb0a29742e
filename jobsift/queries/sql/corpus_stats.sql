SELECT count(*) AS job_count, count(*) FILTER (is_synthetic) AS synthetic_jobs,
       count(*) AS indexed_jobs, count(*) FILTER (has_salary_data) AS with_salary,
       count(*) FILTER (company_id IN (SELECT id FROM companies)) AS with_company,
       count(*) FILTER (id IN (SELECT job_id FROM job_skills)) AS with_skills,
       max(id) AS max_id, min(listed_at) AS first_listed_at, max(listed_at) AS last_listed_at
FROM {{annualized: jobs}}

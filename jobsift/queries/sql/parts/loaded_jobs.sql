SELECT * FROM jobs
UNION ALL BY NAME
SELECT * EXCLUDE (normalized_salary_min_annual, normalized_salary_max_annual, has_salary_data)
FROM {{load_postings}}

SELECT id, normalized_salary_min_annual, normalized_salary_max_annual, has_salary_data
FROM {{annualized: jobs}}

SELECT id, title, description, city, raw_salary_min, raw_salary_max, raw_salary_median,
       raw_pay_period, normalized_salary_min_annual, normalized_salary_max_annual, has_salary_data
FROM {{annualized: {{updated_jobs}}}}

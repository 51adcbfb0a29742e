SELECT id, title, state, work_type, listed_at, normalized_salary_max_annual
FROM {{annualized: jobs}}
WHERE lower(state) IN ('ju', 'qh', 'yr', 'jd') AND lower(work_type) IN ('full_time', 'contract')
  AND remote_allowed
  AND listed_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
  AND listed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
  AND (NOT has_salary_data OR normalized_salary_max_annual >= 40000)

SELECT field, value,
       count(*) FILTER (NOT is_synthetic) AS real_jobs,
       count(*) FILTER (is_synthetic) AS synthetic_jobs,
       real_jobs / (SELECT nullif(count(*), 0) FROM jobs WHERE NOT is_synthetic) AS real_share,
       synthetic_jobs / (SELECT nullif(count(*), 0) FROM jobs WHERE is_synthetic) AS synthetic_share
FROM (
  SELECT is_synthetic,
         unnest(['state', 'work_type', 'raw_pay_period', 'remote_allowed', 'has_salary_data']) AS field,
         unnest([state, work_type, raw_pay_period, remote_allowed::TEXT, has_salary_data::TEXT]) AS value
  FROM {{annualized: jobs}}
)
GROUP BY field, value

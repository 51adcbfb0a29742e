WITH paid AS (
  SELECT id AS job_id, lower(coalesce(state, '')) AS state_key,
         normalized_salary_max_annual::DOUBLE AS pay
  FROM {{annualized: jobs}} WHERE has_salary_data AND NOT is_synthetic
), levels AS (
  SELECT 'all' AS level, NULL::TEXT AS skill_name, NULL::TEXT AS state_key, pay FROM paid
  UNION ALL SELECT 'state', NULL, state_key, pay FROM paid
  UNION ALL SELECT 'skill', skill_name, NULL, pay FROM paid JOIN job_skills USING (job_id)
  UNION ALL SELECT 'skill_state', skill_name, state_key, pay FROM paid JOIN job_skills USING (job_id)
)
SELECT level, skill_name, state_key, count(*) AS job_count, quantile_cont(pay, 0.25) AS p25,
       quantile_cont(pay, 0.5) AS p50, quantile_cont(pay, 0.75) AS p75
FROM levels
GROUP BY ALL

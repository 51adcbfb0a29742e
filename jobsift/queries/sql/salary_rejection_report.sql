WITH scaled AS (
  SELECT *, coalesce(upper(raw_pay_period), '') AS pay_period,
         MAP {'HOURLY': 2080, 'WEEKLY': 52, 'MONTHLY': 12, 'YEARLY': 1}[pay_period] AS periods,
         round(coalesce(raw_salary_min, raw_salary_median) * periods, 2) AS low,
         round(coalesce(raw_salary_max, raw_salary_median) * periods, 2) AS high
  FROM jobs WHERE NOT is_synthetic
)
SELECT pay_period,
       CASE WHEN coalesce(raw_salary_min, raw_salary_max, raw_salary_median) IS NULL THEN 'no_amount'
            WHEN periods IS NULL THEN 'unknown_period'
            WHEN low IS NULL OR high IS NULL THEN 'missing_bound'
            WHEN high < 1000 THEN 'too_low'
            WHEN low > 2000000 THEN 'too_high'
            WHEN low > high THEN 'inverted' ELSE 'ok' END AS outcome,
       count(*) AS job_count, min(id) AS first_id,
       count(*) / sum(count(*)) OVER (PARTITION BY pay_period) AS share
FROM scaled
GROUP BY pay_period, outcome

SELECT id, CASE WHEN NOT has_salary_data THEN 'Salary not listed' ELSE
         {{dollars: low}} || if(low = high, '', ' – ' || {{dollars: high}})
         || MAP {'HOURLY': '/hr', 'WEEKLY': '/wk', 'MONTHLY': '/mo', 'YEARLY': '/yr'}[period]
         || if(period = 'YEARLY', '',
               ' (≈ ' || {{dollars: annual_low}}
               || if(annual_low = annual_high, '', ' – ' || {{dollars: annual_high}}) || '/yr)')
       END AS salary_label
FROM (
  SELECT id, has_salary_data, upper(raw_pay_period) AS period,
         coalesce(raw_salary_min, raw_salary_median) AS low,
         coalesce(raw_salary_max, raw_salary_median) AS high,
         normalized_salary_min_annual AS annual_low, normalized_salary_max_annual AS annual_high
  FROM {{annualized: jobs}}
)

-- The rows of a table with their annual pay.
SELECT * EXCLUDE (periods, low, high, usable),
       if(usable, low, NULL) AS normalized_salary_min_annual,
       if(usable, high, NULL) AS normalized_salary_max_annual,
       usable AS has_salary_data
FROM (
  SELECT *,
         CASE upper(raw_pay_period)
           WHEN 'HOURLY' THEN 2080 WHEN 'WEEKLY' THEN 52 WHEN 'MONTHLY' THEN 12 WHEN 'YEARLY' THEN 1
         END AS periods,
         round(coalesce(raw_salary_min, raw_salary_median) * periods, 2)::DECIMAL(32, 2) AS low,
         round(coalesce(raw_salary_max, raw_salary_median) * periods, 2)::DECIMAL(32, 2) AS high,
         coalesce(high >= 1000 AND low <= 2000000, false) AS usable
  FROM $1
)

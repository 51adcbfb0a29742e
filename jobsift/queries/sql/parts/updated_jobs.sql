SELECT edited.*, jobs.* EXCLUDE (id, title, description, city, raw_salary_min, raw_salary_max,
                                 raw_salary_median, raw_pay_period)
FROM (
  SELECT j.id, {{last_set: title}} AS title, {{last_set: description}} AS description,
         {{last_set: city}} AS city, {{last_set: raw_salary_min}} AS raw_salary_min,
         {{last_set: raw_salary_max}} AS raw_salary_max,
         {{last_set: raw_salary_median}} AS raw_salary_median,
         {{last_set: raw_pay_period}} AS raw_pay_period
  FROM jobs j LEFT JOIN {{accepted_updates}} u ON u.job_id = j.id
  GROUP BY j.id
) edited JOIN jobs ON jobs.id = edited.id

WITH shown AS (
  FROM (SELECT DISTINCT * FROM view_hits) JOIN (SELECT DISTINCT * FROM result_views) USING (view_id)
), states AS (
  SELECT s.hit_id, {{last_set: city}} AS city,
         {{last_set: raw_salary_min}} AS raw_salary_min,
         {{last_set: raw_salary_max}} AS raw_salary_max,
         {{last_set: raw_salary_median}} AS raw_salary_median,
         {{last_set: raw_pay_period}} AS raw_pay_period
  FROM shown s JOIN jobs j ON j.id = s.job_id
  LEFT JOIN {{accepted_updates}} u ON u.job_id = j.id AND u.changed_at <= s.viewed_at
  WHERE NOT EXISTS (
    FROM job_changes c WHERE c.job_id = j.id AND c.op = 'delete' AND c.changed_at <= s.viewed_at
  )
  GROUP BY s.hit_id
)
SELECT hit_id, view_id, job_id, viewed_at, opened,
       CASE WHEN job_id NOT IN (SELECT id FROM jobs) THEN 'unknown_job'
            WHEN d.has_salary_data IS NULL THEN 'deleted'
            WHEN r.city <> '' AND lower(r.city) IS DISTINCT FROM lower(d.city) THEN 'wrong_city'
            WHEN d.normalized_salary_max_annual < r.min_salary_annual THEN 'below_floor'
       END AS fault,
       d.city AS job_city, d.normalized_salary_max_annual AS annual_max
FROM shown r LEFT JOIN {{annualized: states}} d USING (hit_id)
WHERE fault IS NOT NULL

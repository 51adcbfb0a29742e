WITH edits AS (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY changed_at, change_id)::INT AS version_no
  FROM {{accepted_updates}}
  WHERE list_has_any(set_columns,
                     ['raw_salary_min', 'raw_salary_max', 'raw_salary_median', 'raw_pay_period'])
), versions AS (
  SELECT job_id, version_no, change_id, changed_at AS valid_from FROM edits
  UNION ALL SELECT id, 0, NULL, created_at FROM jobs WHERE id IN (SELECT job_id FROM edits)
), states AS (
  SELECT j.id, v.version_no, v.change_id, v.valid_from,
         {{last_set: raw_salary_min}} AS raw_salary_min,
         {{last_set: raw_salary_max}} AS raw_salary_max,
         {{last_set: raw_salary_median}} AS raw_salary_median,
         {{last_set: raw_pay_period}} AS raw_pay_period
  FROM versions v JOIN jobs j ON j.id = v.job_id
  LEFT JOIN edits u ON u.job_id = v.job_id AND u.version_no <= v.version_no
  GROUP BY j.id, v.version_no, v.change_id, v.valid_from
)
SELECT id, version_no, change_id, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
       normalized_salary_min_annual, normalized_salary_max_annual, has_salary_data
FROM {{annualized: states}}

WITH postings AS (SELECT * FROM {{conform_postings}} WHERE id IS NOT NULL),
     kept AS (
  FROM (SELECT * FROM jobs UNION ALL BY NAME SELECT * FROM postings)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no NULLS FIRST) = 1
)
SELECT p.row_no, id, k.row_no AS kept_row_no, list_filter([
         if(p.title IS DISTINCT FROM k.title, 'title', NULL),
         if(p.description IS DISTINCT FROM k.description, 'description', NULL),
         if(p.city IS DISTINCT FROM k.city, 'city', NULL),
         if(p.state IS DISTINCT FROM k.state, 'state', NULL),
         if(p.work_type IS DISTINCT FROM k.work_type, 'work_type', NULL),
         if(p.raw_salary_min IS DISTINCT FROM k.raw_salary_min, 'raw_salary_min', NULL),
         if(p.raw_salary_max IS DISTINCT FROM k.raw_salary_max, 'raw_salary_max', NULL),
         if(p.raw_salary_median IS DISTINCT FROM k.raw_salary_median, 'raw_salary_median', NULL),
         if(p.raw_pay_period IS DISTINCT FROM k.raw_pay_period, 'raw_pay_period', NULL)
       ], lambda name: name IS NOT NULL) AS differing
FROM postings p JOIN kept k USING (id)
WHERE p.row_no IS DISTINCT FROM k.row_no

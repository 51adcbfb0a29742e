WITH parsed AS (
  SELECT *,
         CASE WHEN {{number: min_salary}} IS NOT NULL
              THEN try_cast(regexp_replace(min_salary, '[\t-\r ]', '', 'g') AS DOUBLE) END AS amount,
         CASE WHEN isfinite(amount) THEN amount END AS min_salary_annual,
         if(coalesce(page, '') = '', 1, {{whole: page}}) AS page_no,
         if(coalesce(page_size, '') = '', 20, {{whole: page_size}}) AS asked_size,
         if(asked_size > 50, 50, asked_size) AS size
  FROM (SELECT DISTINCT * FROM search_log)
)
SELECT log_id, {{rewrite: p.q}} AS q, nullif(p.city, '') AS city, min_salary_annual,
       page_no AS page, size AS page_size,
       CASE WHEN page_no IS NULL OR size IS NULL OR (min_salary <> '' AND min_salary_annual IS NULL)
            THEN 'invalid'
            WHEN page_no < 1 OR size < 1 OR (page_no::HUGEINT - 1) * size >= 10000 THEN 'out_of_range'
            ELSE 'ok' END AS status
FROM parsed p

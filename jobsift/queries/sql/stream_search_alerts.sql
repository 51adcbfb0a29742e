WITH arrived AS (
  SELECT * EXCLUDE (normalized_salary_min_annual, normalized_salary_max_annual, has_salary_data),
         'US' AS country
  FROM {{first_postings}} ANTI JOIN jobs USING (id)
), no_skills AS (FROM job_skills LIMIT 0)
SELECT request_id, id, typos, display_title
FROM (WITH jobs AS (FROM arrived), job_skills AS (FROM no_skills) FROM {{hits}})
JOIN (SELECT DISTINCT request_id, token_count AS words FROM {{request_tokens}}) USING (request_id, words)

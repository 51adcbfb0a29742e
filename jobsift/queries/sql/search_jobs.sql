WITH search_requests AS (
  SELECT 1 AS request_id, 'C# developer' AS q, NULL::TEXT AS city, 60000 AS min_salary_annual
)
SELECT rank, id, display_title, company_name, city, normalized_salary_max_annual,
       listed_at_timestamp, words, typos, proximity, attribute, exactness
FROM {{ranked_hits}}
WHERE rank <= 20

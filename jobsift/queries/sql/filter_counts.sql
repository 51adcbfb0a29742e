SELECT request_id, count(id) FILTER (by_salary) AS pass_salary, count(id) FILTER (by_city) AS pass_city,
       count(id) FILTER (by_salary AND by_city) AS pass_both,
       count(id) FILTER (by_salary AND by_city AND NOT has_salary_data) AS pass_both_unsalaried
FROM (
  SELECT request_id, id, has_salary_data,
         min_salary_annual IS NULL OR NOT has_salary_data
           OR normalized_salary_max_annual::DOUBLE >= min_salary_annual AS by_salary,
         coalesce(r.city, '') = '' OR lower(r.city) = lower(j.city) AS by_city
  FROM search_requests r LEFT JOIN {{annualized: jobs}} j ON true
)
GROUP BY request_id

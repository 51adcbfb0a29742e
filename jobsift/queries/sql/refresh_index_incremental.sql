SELECT id, title, skills, company_name, description, city, normalized_salary_max_annual,
       has_salary_data, listed_at_timestamp, display_title, max(id) OVER () AS new_mark
FROM {{after_load: {{build_search_docs}}}}
WHERE coalesce(id > (SELECT max(id) FROM jobs), true)

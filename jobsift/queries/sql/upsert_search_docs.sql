SELECT id, title, skills, company_name, description, city, normalized_salary_max_annual,
       has_salary_data, listed_at_timestamp, display_title
FROM (SELECT *, 1 AS build FROM {{build_search_docs}} UNION ALL SELECT *, 2 FROM {{changed_documents}})
QUALIFY build = max(build) OVER (PARTITION BY id)

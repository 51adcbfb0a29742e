SELECT id, title, skills, company_name, description, city, normalized_salary_max_annual,
       has_salary_data, display_title
FROM {{changed_documents}}

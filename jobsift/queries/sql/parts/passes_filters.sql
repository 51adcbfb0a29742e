-- Whether the document d passes the filters of the request r.
(coalesce(r.city, '') = '' OR lower(r.city) = lower(d.city))
AND (r.min_salary_annual IS NULL OR NOT d.has_salary_data
     OR d.normalized_salary_max_annual >= r.min_salary_annual)

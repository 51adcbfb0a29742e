SELECT facet, min(spelling) AS value, count(*) AS doc_count
FROM (SELECT unnest(['city', 'state', 'work_type', 'remote_allowed', 'has_salary_data']) AS facet,
             unnest([city, state, work_type, remote_allowed::TEXT, has_salary_data::TEXT]) AS spelling
      FROM {{annualized: jobs}})
WHERE spelling <> ''
GROUP BY facet, lower(spelling)
QUALIFY row_number() OVER (PARTITION BY facet ORDER BY min(spelling)) <= 200

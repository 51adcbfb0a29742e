-- The result of a statement on the store as it is once the feeds are loaded.
WITH new_companies AS (SELECT * EXCLUDE (is_new) FROM {{load_companies}}),
     new_jobs AS {{loaded_jobs}},
     new_skills AS (SELECT * EXCLUDE (is_new) FROM {{loaded_skills}})
FROM (
  WITH companies AS (FROM new_companies), jobs AS (FROM new_jobs), job_skills AS (FROM new_skills)
  FROM $1
)

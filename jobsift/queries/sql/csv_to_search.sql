WITH csv_companies AS {{from_csv: {{load_companies}}}},
     csv_jobs AS {{from_csv: {{loaded_jobs}}}},
     csv_skills AS {{from_csv: {{load_skills}}}}
SELECT *, (SELECT (4 * count(*) + 2) // 3 FROM csv_jobs) AS total_indexed_jobs
FROM (
  WITH companies AS (FROM csv_companies), jobs AS (FROM csv_jobs), job_skills AS (FROM csv_skills)
  FROM {{search_batch}}
)

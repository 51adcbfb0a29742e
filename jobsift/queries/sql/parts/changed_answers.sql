-- The answers to the saved searches after all updates and deletions.
WITH changed_jobs AS {{remaining_jobs}}
FROM (WITH jobs AS (FROM changed_jobs) FROM {{export_results_json}})

-- The documents of the store as it is after all updates and deletions.
WITH changed_jobs AS {{remaining_jobs}}
FROM (WITH jobs AS (FROM changed_jobs) FROM {{build_search_docs}})

SELECT DISTINCT * FROM job_changes
WHERE op = 'update' AND NOT (coalesce(list_contains(set_columns, 'title'), false) AND title IS NULL)

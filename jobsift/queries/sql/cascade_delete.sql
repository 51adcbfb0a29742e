SELECT id, deleted_at IS NOT NULL AS is_deleted, deleted_at, skills_before,
       if(deleted_at IS NULL, skills_before, 0) AS skills_after
FROM (
  SELECT id,
         (SELECT min(changed_at) FROM job_changes WHERE job_id = id AND op = 'delete') AS deleted_at,
         (SELECT count(*) FROM job_skills WHERE job_id = id) AS skills_before
  FROM jobs
)

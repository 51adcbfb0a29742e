SELECT * FROM (
  SELECT f.* EXCLUDE (job_id, skill_abr), {{whole: f.job_id}} AS job_id, skill_abr AS skill_name
  FROM skill_feed f
)
WHERE job_id IS NOT NULL AND skill_name <> ''

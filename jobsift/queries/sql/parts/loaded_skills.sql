SELECT job_id, skill_name, false AS is_new FROM job_skills
UNION ALL
SELECT DISTINCT job_id, skill_name, true
FROM {{loadable_skills}} ANTI JOIN job_skills USING (job_id, skill_name)
WHERE job_id IN (SELECT id FROM jobs UNION SELECT id FROM {{first_postings}})

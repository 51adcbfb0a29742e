SELECT DISTINCT job_id, lower(skill_name) AS skill FROM job_skills

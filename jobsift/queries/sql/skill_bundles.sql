WITH RECURSIVE tags AS (FROM {{tags}} QUALIFY count(*) OVER (PARTITION BY skill) >= 5),
     subsets AS (
  SELECT job_id, [skill] AS skills FROM tags
  UNION ALL
  SELECT job_id, list_append(skills, skill) FROM subsets JOIN tags USING (job_id)
  WHERE len(skills) < 4 AND skill > skills[-1]
)
SELECT skills, count(*) AS job_count,
       count(*) / (SELECT count(DISTINCT job_id) FROM job_skills) AS support
FROM subsets
WHERE len(skills) > 1
GROUP BY skills
HAVING count(*) >= 5 AND 500 * count(*) >= (SELECT count(DISTINCT job_id) FROM job_skills)

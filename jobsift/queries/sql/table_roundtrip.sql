FROM {{column_counts: companies}}
UNION ALL FROM {{column_counts: jobs}}
UNION ALL FROM (WITH pairs AS (SELECT DISTINCT * FROM job_skills)
                FROM (WITH job_skills AS (FROM pairs) FROM {{column_counts: job_skills}}))

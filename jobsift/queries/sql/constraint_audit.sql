WITH c AS (SELECT id, name FROM companies
           UNION ALL SELECT {{whole: company_id}}, name FROM company_feed),
     j AS (SELECT id, title, company_id FROM jobs
           UNION ALL SELECT {{whole: job_id}}, title, {{whole: company_id}} FROM posting_feed),
     s AS (SELECT job_id, skill_name FROM job_skills
           UNION ALL SELECT {{whole: job_id}}, skill_abr FROM skill_feed)
SELECT 'companies' AS table_name, 'not_null:id' AS rule_name, count(*) - count(id) AS violations FROM c
UNION ALL SELECT 'companies', 'not_null:name', count(*) - count(name) FROM c
UNION ALL SELECT 'companies', 'primary_key', count(id) - count(DISTINCT id) FROM c
UNION ALL SELECT 'jobs', 'not_null:id', count(*) - count(id) FROM j
UNION ALL SELECT 'jobs', 'not_null:title', count(*) - count(title) FROM j
UNION ALL SELECT 'jobs', 'primary_key', count(id) - count(DISTINCT id) FROM j
UNION ALL SELECT 'jobs', 'foreign_key', count(company_id) FROM j ANTI JOIN c ON c.id = j.company_id
UNION ALL SELECT 'job_skills', 'not_null:job_id', count(*) - count(job_id) FROM s
UNION ALL SELECT 'job_skills', 'not_null:skill_name', count(*) - count(skill_name) FROM s
UNION ALL SELECT 'job_skills', 'primary_key', count(*) - count(DISTINCT (job_id, skill_name)) FROM s
          WHERE job_id IS NOT NULL AND skill_name IS NOT NULL
UNION ALL SELECT 'job_skills', 'foreign_key', count(job_id) FROM s ANTI JOIN j ON j.id = s.job_id

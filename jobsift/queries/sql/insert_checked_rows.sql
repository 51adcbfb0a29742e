WITH company_rows AS (
  SELECT row_no, id, id AS key, id IS NULL OR name IS NULL AS has_null,
         id IN (SELECT id FROM companies) AS is_stored, false AS is_orphan
  FROM (SELECT *, {{whole: company_id}} AS id FROM company_feed)
), company_fates AS {{fates: company_rows}},
posting_rows AS (
  SELECT row_no, id, id AS key, id IS NULL OR title IS NULL AS has_null,
         id IN (SELECT id FROM jobs) AS is_stored,
         parent IS NOT NULL AND parent NOT IN (
           SELECT id FROM companies UNION SELECT id FROM company_fates WHERE outcome = 'inserted'
         ) AS is_orphan
  FROM (SELECT *, {{whole: job_id}} AS id, {{whole: company_id}} AS parent FROM posting_feed)
), posting_fates AS {{fates: posting_rows}},
skill_rows AS (
  SELECT row_no, id, (id, skill_abr) AS key, id IS NULL OR skill_abr IS NULL AS has_null,
         EXISTS (FROM job_skills s WHERE s.job_id = f.id AND skill_name = skill_abr) AS is_stored,
         id NOT IN (
           SELECT id FROM jobs UNION SELECT id FROM posting_fates WHERE outcome = 'inserted'
         ) AS is_orphan
  FROM (SELECT *, {{whole: job_id}} AS id FROM skill_feed) f
)
SELECT 'companies' AS feed, * FROM company_fates
UNION ALL SELECT 'postings', * FROM posting_fates
UNION ALL SELECT 'skills', * FROM {{fates: skill_rows}}

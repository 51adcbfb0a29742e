WITH company_ids AS (SELECT id, is_new FROM {{load_companies}}),
     job_ids AS (SELECT id FROM {{loaded_jobs}}),
     rejected AS {{quarantine_feed_rows}},
     counts (feed, rows_read, orphan_refs, rows_before, rows_stored) AS (
  SELECT 'companies', (SELECT count(*) FROM company_feed), 0,
         (SELECT count(*) FROM companies), (SELECT count(*) FROM company_ids)
  UNION ALL
  SELECT 'postings', (SELECT count(*) FROM posting_feed),
         (SELECT count(company_id) FROM {{conform_postings}}
          WHERE id IS NOT NULL AND company_id NOT IN (SELECT id FROM company_ids)),
         (SELECT count(*) FROM jobs), (SELECT count(*) FROM job_ids)
  UNION ALL
  SELECT 'skills', (SELECT count(*) FROM skill_feed),
         (SELECT count(*) FROM {{loadable_skills}} WHERE job_id NOT IN (SELECT id FROM job_ids)),
         (SELECT count(*) FROM job_skills), (SELECT count(*) FROM {{loaded_skills}})
)
SELECT feed, rows_read, (SELECT count(*) FROM rejected r WHERE r.feed = c.feed) AS rows_rejected,
       orphan_refs, rows_stored - rows_before AS rows_inserted, rows_stored
FROM counts c

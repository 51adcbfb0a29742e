WITH feed_rows AS (
  SELECT 'companies' AS feed, row_no, company_id AS raw_key, false AS no_skill FROM company_feed
  UNION ALL SELECT 'postings', row_no, job_id, false FROM posting_feed
  UNION ALL SELECT 'skills', row_no, job_id, coalesce(skill_abr, '') = '' FROM skill_feed
)
SELECT feed, row_no, raw_key,
       CASE WHEN coalesce(raw_key, '') = '' THEN 'missing_key'
            WHEN no_skill THEN 'missing_skill'
            WHEN {{whole: raw_key}} IS NULL THEN 'bad_key' END AS reason
FROM feed_rows
WHERE reason IS NOT NULL

SELECT 'postings' AS feed, company_id AS parent_id, count(*) AS "rows", min(row_no) AS first_row_no
FROM {{conform_postings}} p ANTI JOIN {{load_companies}} c ON c.id = p.company_id
WHERE p.id IS NOT NULL AND company_id IS NOT NULL
GROUP BY company_id
UNION ALL
SELECT 'skills', job_id, count(*), min(row_no)
FROM {{loadable_skills}} ANTI JOIN {{loaded_jobs}} ON id = job_id
GROUP BY job_id

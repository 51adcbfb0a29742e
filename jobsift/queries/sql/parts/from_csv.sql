-- The result of a statement on an empty store, with the delivered CSV files as the feeds.
WITH no_companies AS (FROM companies LIMIT 0),
     no_jobs AS (FROM jobs LIMIT 0),
     no_skills AS (FROM job_skills LIMIT 0)
FROM (
  WITH companies AS (FROM no_companies), jobs AS (FROM no_jobs), job_skills AS (FROM no_skills),
       company_feed AS (
         SELECT row_no, {{field: company_id}} AS company_id, {{field: name}} AS name,
                {{field: city}} AS city, {{field: state}} AS state, {{field: country}} AS country
         FROM {{csv_records: 'companies'}}),
       posting_feed AS (
         SELECT *, row_number() OVER (ORDER BY file_id, record_no) AS row_no
         FROM {{read_posting_csv}}),
       skill_feed AS (
         SELECT row_no, {{field: job_id}} AS job_id, {{field: skill_abr}} AS skill_abr
         FROM {{csv_records: 'skills'}})
  FROM $1
)

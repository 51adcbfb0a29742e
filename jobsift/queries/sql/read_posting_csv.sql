SELECT file_id, record_no,
       {{field: job_id}} AS job_id, {{field: company_id}} AS company_id,
       {{field: title}} AS title, {{field: description}} AS description,
       {{field: location}} AS location, {{field: formatted_work_type}} AS formatted_work_type,
       {{field: remote_allowed}} AS remote_allowed, {{field: min_salary}} AS min_salary,
       {{field: max_salary}} AS max_salary, {{field: med_salary}} AS med_salary,
       {{field: pay_period}} AS pay_period, {{field: listed_time}} AS listed_time
FROM {{csv_records: 'postings'}}

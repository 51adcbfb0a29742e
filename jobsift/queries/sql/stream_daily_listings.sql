SELECT make_timestamp(epoch_us(listed_at))::DATE AS listed_day, lower(coalesce(state, '')) AS state_key,
       count(*) AS job_count, count(*) FILTER (p.remote_allowed) AS remote_jobs,
       count(*) FILTER (has_salary_data) AS salaried_jobs,
       count(*) FILTER (epoch_us(received_at) - epoch_us(listed_at) > 86400000000) AS late_jobs
FROM {{first_postings}} p JOIN posting_feed USING (row_no)
GROUP BY ALL

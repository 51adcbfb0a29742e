WITH gaps AS (
  SELECT *, epoch_us(requested_at) - lag(epoch_us(requested_at)) OVER (
    PARTITION BY visitor_id ORDER BY requested_at, log_id) > 1800000000 AS after_gap
  FROM (SELECT DISTINCT * FROM search_log WHERE visitor_id IS NOT NULL)
), numbered AS (
  SELECT *, count(*) FILTER (after_gap) OVER (
    PARTITION BY visitor_id ORDER BY requested_at, log_id) AS session_no
  FROM gaps
)
SELECT visitor_id, min(requested_at) AS session_start, max(requested_at) AS session_end,
       count(*) AS request_count, count(opened_job_id) AS opened_count,
       min(requested_at) FILTER (opened_job_id IS NOT NULL) AS first_opened_at,
       last(q ORDER BY requested_at, log_id) FILTER (q <> '') AS last_query
FROM numbered
GROUP BY visitor_id, session_no

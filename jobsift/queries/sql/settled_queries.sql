WITH requests AS (
  SELECT *, NOT coalesce(
    visitor_id IS NOT NULL
    AND lead(epoch_us(requested_at)) OVER visit - epoch_us(requested_at) <= 3000000
    AND length(lead(query_text) OVER visit) > length(query_text)
    AND starts_with(lead(query_text) OVER visit, query_text), false) AS settled
  FROM (SELECT DISTINCT *, lower(coalesce(q, '')) AS query_text FROM search_log)
  WINDOW visit AS (PARTITION BY visitor_id ORDER BY requested_at, log_id)
)
SELECT query_text, count(*) AS request_count, count(*) FILTER (settled) AS settled_count,
       count(DISTINCT visitor_id) FILTER (settled) AS settled_visitors,
       count(opened_job_id) FILTER (settled) AS opened_count
FROM requests
WHERE query_text <> ''
GROUP BY query_text

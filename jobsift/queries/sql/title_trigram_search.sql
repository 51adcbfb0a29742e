WITH pairs AS (
  SELECT a.text AS q, b.text AS title, count(*) AS shared, a.size + b.size - count(*) AS either
  FROM {{trigram_rows: (SELECT q AS text FROM search_requests)}} a
  JOIN {{trigram_rows: (SELECT title AS text FROM jobs)}} b USING (trigram)
  GROUP BY a.text, b.text, a.size, b.size
)
SELECT request_id, id, shared / either AS similarity
FROM pairs JOIN search_requests USING (q) JOIN jobs USING (title)
WHERE 10 * shared >= 3 * either

WITH requests AS (
  SELECT visitor_id, array_to_string({{tokens: q}}, ' ') AS query_text,
         to_timestamp((floor(epoch(requested_at) / 21600) - unnest([0, 1, 2, 3])) * 21600) AS window_start
  FROM (SELECT DISTINCT log_id, visitor_id, requested_at, {{rewrite: l.q}} AS q FROM search_log l)
)
SELECT window_start, row_number() OVER (
         PARTITION BY window_start ORDER BY count(DISTINCT visitor_id) DESC, count(*) DESC, query_text
       )::INT AS rank,
       query_text, count(DISTINCT visitor_id) AS visitor_count, count(*) AS request_count
FROM requests
WHERE query_text <> ''
GROUP BY window_start, query_text
QUALIFY rank <= 10

WITH searched AS (
  SELECT log_id, visitor_id, rtrim(unnest({{pieces: {{rewrite: q}}}}), '.,;:!?)') AS candidate
  FROM search_log
), titled AS (
  SELECT id, rtrim(unnest({{pieces: {{rewrite: title}}}}), '.,;:!?)') AS piece FROM jobs
)
SELECT candidate, count(DISTINCT log_id) AS request_count, count(DISTINCT visitor_id) AS visitor_count,
       (SELECT count(DISTINCT id) FROM titled WHERE piece = candidate) AS title_count
FROM searched
WHERE regexp_matches(candidate, '\p{L}') AND regexp_matches(candidate, '[#+./&-]')
GROUP BY candidate

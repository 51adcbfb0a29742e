-- Every hit of every request, with its features and its document.
WITH typed AS {{request_tokens}}, found AS {{occurrences}},
     nearest AS (
  SELECT request_id, id, token_no, distance, attr, position, term = token AS is_exact
  FROM {{token_matches}} JOIN found USING (term)
  QUALIFY distance = min(distance) OVER (PARTITION BY request_id, id, token_no)
), counted AS (
  FROM nearest QUALIFY token_no = dense_rank() OVER (PARTITION BY request_id, id ORDER BY token_no)
), per_token AS (
  SELECT b.request_id, b.id, min(b.distance) AS distance, min(b.attr) AS attr,
         bool_or(b.is_exact) AS is_exact,
         min(CASE WHEN b.token_no = 1 THEN 0
                  WHEN a.attr <> b.attr OR a.position = b.position THEN 8
                  WHEN b.position > a.position THEN least(b.position - a.position, 8)
                  ELSE least(a.position - b.position + 1, 8) END) AS cost
  FROM counted b
  LEFT JOIN counted a ON a.request_id = b.request_id AND a.id = b.id AND a.token_no = b.token_no - 1
  GROUP BY b.request_id, b.id, b.token_no
), features AS (
  SELECT request_id, id, count(*)::INT AS words, sum(distance)::INT AS typos,
         sum(cost)::INT AS proximity, sum(attr)::INT AS attribute,
         sum(is_exact::INT)::INT AS exactness
  FROM per_token GROUP BY request_id, id
  UNION ALL
  SELECT request_id, id, 0, 0, 0, 0, 0
  FROM (FROM search_requests ANTI JOIN typed USING (request_id)), jobs
)
SELECT f.*, d.* EXCLUDE (id)
FROM features f JOIN search_requests r USING (request_id) JOIN {{build_search_docs}} d USING (id)
WHERE {{passes_filters}}

WITH vocabulary AS {{term_vocabulary}},
     unknown AS (
  SELECT token, count(DISTINCT request_id) AS request_count
  FROM {{query_tokens: (SELECT log_id AS request_id, {{rewrite: l.q}} AS q FROM search_log l)}}
  GROUP BY token
  HAVING NOT EXISTS (FROM vocabulary WHERE starts_with(term, token))
), near AS (
  SELECT a AS token, b AS suggestion, {{distance}} AS distance, doc_freq
  FROM (SELECT token AS a, {{budget: token}} AS budget FROM unknown)
  JOIN (SELECT term AS b, doc_freq FROM vocabulary)
    ON length(b) BETWEEN length(a) - budget AND length(a) + budget
  WHERE distance <= budget
)
SELECT token, request_count, suggestion, distance, doc_freq
FROM unknown LEFT JOIN near USING (token)
QUALIFY row_number() OVER (PARTITION BY token ORDER BY distance, doc_freq DESC, suggestion) = 1

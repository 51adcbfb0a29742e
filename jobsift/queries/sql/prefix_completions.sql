WITH terms AS (
  SELECT term, count(DISTINCT id) AS title_count
  FROM (SELECT id, unnest({{tokens: title}}) AS term FROM {{normalize_terms}})
  GROUP BY term
)
SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY title_count DESC, term)::INT AS rank,
       term, title_count
FROM (SELECT *, left(term, unnest(range(1, length(term) + 1))) AS prefix FROM terms)
QUALIFY rank <= 5

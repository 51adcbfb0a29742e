-- One row per token of each document: term, id, attr and position.
WITH documents AS {{build_search_docs}},
     texts AS (
  SELECT id, unnest([0, 2, 3]) AS attr, 1 AS item, unnest([title, company_name, description]) AS text
  FROM documents
  UNION ALL SELECT id, 1, generate_subscripts(skills, 1), unnest(skills) FROM documents
), placed AS (
  SELECT id, attr, terms,
         sum(len(terms) + 7) OVER (PARTITION BY id, attr ORDER BY item) - len(terms) - 7 AS start
  FROM (SELECT *, {{tokens: text}} AS terms FROM texts)
  WHERE len(terms) > 0
)
SELECT unnest(terms) AS term, id, attr, (start + generate_subscripts(terms, 1) - 1)::INT AS position
FROM placed

WITH documents AS {{build_search_docs}},
     texts AS (
  SELECT id, unnest(['title', 'description', 'company_name']) AS field,
         unnest([title, description, company_name]) AS text
  FROM documents
  UNION ALL SELECT id, 'skills', unnest(skills) FROM documents
)
SELECT field, piece, count(*) AS occurrences, count(DISTINCT id) AS doc_count, min(id) AS first_id
FROM (SELECT id, field, unnest({{pieces: text}}) AS piece FROM texts)
WHERE regexp_matches(piece, 'objective-c|node\.js|next\.js|vue\.js|\.net|c\+\+|c#|f#')
GROUP BY field, piece

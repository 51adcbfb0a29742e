SELECT id,
       CASE WHEN count(indexed.value) = 0 THEN 'missing'
            WHEN count(rebuilt.value) = 0 THEN 'ghost' ELSE 'stale' END AS status,
       coalesce(list(field ORDER BY field) FILTER (indexed.value <> rebuilt.value), []) AS changed_fields
FROM {{document_values: {{build_search_docs}}}} indexed
FULL JOIN {{document_values: {{after_load: {{changed_documents}}}}}} rebuilt USING (id, field)
WHERE indexed.value IS DISTINCT FROM rebuilt.value
GROUP BY id

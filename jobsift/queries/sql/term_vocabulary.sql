SELECT term, count(DISTINCT id) AS doc_freq, count(DISTINCT id) FILTER (attr = 0) AS title_doc_freq,
       count(*) AS occurrences
FROM {{occurrences}}
GROUP BY term

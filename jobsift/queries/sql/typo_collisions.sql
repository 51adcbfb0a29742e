WITH vocabulary AS {{term_vocabulary}}
SELECT a AS term, b AS neighbor, {{distance}} AS distance, term_docs, neighbor_docs
FROM (SELECT term AS a, doc_freq AS term_docs, {{budget: term}} AS budget
      FROM vocabulary WHERE title_doc_freq > 0)
JOIN (SELECT term AS b, doc_freq AS neighbor_docs FROM vocabulary)
  ON length(b) BETWEEN length(a) - budget AND length(a) + budget
WHERE a <> b AND distance <= budget

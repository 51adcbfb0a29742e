-- One row per trigram of each distinct text of a table with the column text.
SELECT text, len(trigrams) AS size, unnest(trigrams) AS trigram
FROM (SELECT text, {{trigrams: text}} AS trigrams FROM (SELECT DISTINCT text FROM $1))

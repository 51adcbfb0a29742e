SELECT term, id, attr, list(position ORDER BY position) AS positions FROM {{occurrences}} GROUP BY ALL

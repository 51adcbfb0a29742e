-- The tokens of the table typed, each with the terms of the table found that it matches.
WITH candidates AS (
  SELECT token, half_typed, budget, term, token AS a,
         if(half_typed, left(term, length(token) + slack), term) AS b
  FROM (SELECT *, unnest(if(half_typed, range(-budget, budget + 1), [0])) AS slack
        FROM (SELECT DISTINCT token, half_typed, {{budget: token}} AS budget FROM typed))
  JOIN (SELECT DISTINCT term FROM found)
    ON length(term) BETWEEN length(token) - budget AND if(half_typed, 1e9, length(token) + budget)
  WHERE budget > 0 OR a = b
)
SELECT typed.*, term, distance
FROM typed JOIN (
  SELECT token, half_typed, term, min(distance) AS distance
  FROM (SELECT *, {{distance}} AS distance FROM candidates)
  WHERE distance <= budget
  GROUP BY ALL
) USING (token, half_typed)

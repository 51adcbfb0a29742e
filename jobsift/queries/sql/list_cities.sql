SELECT row_number() OVER (ORDER BY min(j.city))::INT AS position, min(j.city) AS city
FROM jobs j
WHERE j.city <> ''
GROUP BY lower(j.city)
QUALIFY position <= 200

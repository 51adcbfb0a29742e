SELECT request_id, facet, value, count(*) AS hit_count
FROM (SELECT request_id, unnest(['city', 'state', 'work_type']) AS facet,
             lower(unnest([city, state, work_type])) AS value
      FROM {{hits}})
WHERE value <> ''
GROUP BY request_id, facet, value
QUALIFY row_number() OVER (PARTITION BY request_id, facet ORDER BY value) <= 200

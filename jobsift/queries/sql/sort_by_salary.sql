SELECT request_id, direction, row_number() OVER (
         PARTITION BY request_id, direction
         ORDER BY words DESC, typos, proximity, attribute,
                  normalized_salary_max_annual * if(direction = 'asc', 1, -1) NULLS LAST,
                  exactness DESC, id
       )::INT AS rank, id, normalized_salary_max_annual
FROM (SELECT *, unnest(['desc', 'asc']) AS direction FROM {{hits}})
QUALIFY rank <= 20

SELECT city_key,
       row_number() OVER (PARTITION BY city_key ORDER BY {{millis: listed_at}} DESC, id)::INT AS rank,
       id, title AS display_title, {{millis: listed_at}} AS listed_at_timestamp
FROM {{scoped_jobs}}
QUALIFY rank <= 20

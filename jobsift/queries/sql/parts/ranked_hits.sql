SELECT *, row_number() OVER (
  PARTITION BY request_id
  ORDER BY words DESC, typos, proximity, attribute, listed_at_timestamp DESC, exactness DESC, id
)::INT AS rank
FROM {{hits}}

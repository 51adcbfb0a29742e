WITH gaps AS (
  SELECT id, listed_at, offer, epoch_us(listed_at) - lag(epoch_us(listed_at)) OVER (
    PARTITION BY offer ORDER BY listed_at, id) > 30 * 86400000000 AS after_gap
  FROM (SELECT *, [company_id::TEXT, lower(title), lower(coalesce(city, ''))] AS offer FROM jobs)
  WHERE NOT is_synthetic AND company_id IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY offer ORDER BY listed_at, id) AS chain_no
  FROM gaps
)
SELECT id, first(id) OVER chain AS chain_id, (row_number() OVER chain - 1)::INT AS repost_no,
       (count(*) OVER (PARTITION BY offer, chain_no))::INT AS chain_size,
       lead(id) OVER chain IS NULL AS is_latest
FROM numbered
WINDOW chain AS (PARTITION BY offer, chain_no ORDER BY listed_at, id)
QUALIFY chain_size > 1

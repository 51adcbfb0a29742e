WITH RECURSIVE named AS (
  SELECT id, lower(c.city) AS city,
         array_to_string(if(words[-1] IN ('inc', 'llc', 'ltd', 'co'), words[:-2], words), ' ') AS name_key
  FROM (SELECT *, regexp_extract_all(lower(name), '[\p{L}\p{N}]+') AS words FROM companies) c
  WHERE c.city <> '' AND length(name_key) >= 8
), links AS (
  SELECT id, linked
  FROM (SELECT id, city, name_key AS a FROM named)
  JOIN (SELECT id AS linked, city, name_key AS b FROM named) USING (city)
  WHERE {{distance}} <= 1
), reached AS (
  SELECT id, id AS start FROM companies UNION SELECT linked, start FROM reached JOIN links USING (id)
), members AS (
  SELECT id, min(start) AS survivor_id,
         (SELECT count(*) FROM jobs WHERE company_id = r.id AND NOT is_synthetic) AS own_jobs
  FROM reached r GROUP BY id
)
SELECT id, survivor_id, count(*) OVER (PARTITION BY survivor_id) AS group_size,
       (sum(own_jobs) OVER (PARTITION BY survivor_id))::BIGINT AS group_jobs
FROM members

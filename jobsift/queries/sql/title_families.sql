WITH RECURSIVE titles AS (SELECT title, count(*) AS job_count, min(id) AS id FROM jobs GROUP BY title),
     grams AS MATERIALIZED (
  SELECT id, len({{trigrams: title}}) AS size, unnest({{trigrams: title}}) AS trigram FROM titles
), links AS MATERIALIZED (
  SELECT a.id, b.id AS linked
  FROM grams a JOIN grams b USING (trigram)
  GROUP BY a.id, b.id, a.size + b.size
  HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached AS (
  SELECT id, id AS start FROM titles UNION SELECT linked, start FROM reached JOIN links USING (id)
)
SELECT title, job_count, family_id,
       (sum(job_count) OVER (PARTITION BY family_id))::BIGINT AS family_jobs,
       first(title) OVER (PARTITION BY family_id ORDER BY job_count DESC, title) AS canonical_title
FROM titles JOIN (SELECT id, min(start) AS family_id FROM reached GROUP BY id) USING (id)

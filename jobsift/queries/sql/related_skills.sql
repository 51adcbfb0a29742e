WITH tags AS (SELECT *, count(*) OVER (PARTITION BY skill) AS jobs FROM {{tags}}),
     pairs AS (
  SELECT a.skill, b.skill AS related_skill, count(*) AS shared_jobs,
         count(*) / (a.jobs + b.jobs - count(*)) AS similarity
  FROM tags a JOIN tags b ON a.job_id = b.job_id AND a.skill <> b.skill
  GROUP BY a.skill, b.skill, a.jobs, b.jobs
)
SELECT skill, row_number() OVER (
         PARTITION BY skill ORDER BY similarity DESC, shared_jobs DESC, related_skill)::INT AS rank,
       related_skill, shared_jobs, similarity
FROM pairs
QUALIFY rank <= 10

WITH RECURSIVE tags AS {{tags}},
     links AS (
  SELECT a.skill AS sender, b.skill, count(*) / sum(count(*)) OVER (PARTITION BY a.skill) AS share
  FROM tags a JOIN tags b ON a.job_id = b.job_id AND a.skill <> b.skill
  GROUP BY a.skill, b.skill
), nodes AS (
  SELECT skill, count(sender) AS degree, count(*) OVER () AS n
  FROM (SELECT DISTINCT skill FROM tags) LEFT JOIN links USING (skill)
  GROUP BY skill
), moves AS (
  FROM links
  UNION ALL SELECT a.skill, b.skill, 1 / a.n FROM nodes a, nodes b WHERE a.degree = 0
), scores AS (
  SELECT skill, 1 / n AS score, 0 AS iteration FROM nodes
  UNION ALL
  SELECT m.skill, 0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(share * score), iteration + 1
  FROM scores s JOIN moves m ON m.sender = s.skill
  WHERE iteration < 20
  GROUP BY m.skill, iteration
)
SELECT skill, degree, score FROM nodes JOIN scores USING (skill) WHERE iteration = 20

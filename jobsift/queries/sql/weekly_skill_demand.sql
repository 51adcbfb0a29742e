WITH listed AS (
  SELECT id, date_trunc('week', listed_at AT TIME ZONE 'UTC')::DATE AS week_start
  FROM jobs WHERE NOT is_synthetic
), demand AS (
  SELECT lower({{rewrite: skill_name}}) AS skill, week_start, count(DISTINCT id) AS job_count
  FROM listed JOIN job_skills ON job_id = id
  GROUP BY ALL
)
SELECT d.skill, d.week_start, d.job_count,
       d.job_count / (SELECT count(*) FROM listed l WHERE l.week_start = d.week_start) AS share,
       coalesce(max(e.job_count) FILTER (e.week_start = d.week_start - 7), 0) AS previous_count,
       sum(e.job_count)::BIGINT AS four_week_count
FROM demand d
JOIN demand e ON e.skill = d.skill AND e.week_start BETWEEN d.week_start - 21 AND d.week_start
GROUP BY d.skill, d.week_start, d.job_count

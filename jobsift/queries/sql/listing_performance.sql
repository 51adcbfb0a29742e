WITH shown AS (
  SELECT *, avg(opened::INT) OVER (PARTITION BY position) AS rate
  FROM (SELECT DISTINCT * FROM view_hits) JOIN (SELECT DISTINCT * FROM result_views) USING (view_id)
)
SELECT id, count(hit_id) AS shown_count, count(nullif(opened, false)) AS opened_count,
       count(DISTINCT visitor_id) AS visitor_count, coalesce(sum(rate), 0) AS expected_opens,
       opened_count / nullif(expected_opens, 0) AS appeal, max(viewed_at) AS last_shown_at
FROM jobs LEFT JOIN shown ON job_id = id
GROUP BY id

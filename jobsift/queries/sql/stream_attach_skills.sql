SELECT s.row_no, job_id, skill_name,
       CASE WHEN is_stored THEN 'stored' WHEN count(p.id) > 0 THEN 'matched' ELSE 'unmatched' END AS status,
       if(is_stored, NULL, min(p.row_no)) AS posting_row_no
FROM (SELECT *, job_id IN (SELECT id FROM jobs) AS is_stored FROM {{loadable_skills}}) s
LEFT JOIN (SELECT row_no, received_at, {{whole: job_id}} AS id FROM posting_feed) p
  ON p.id = job_id AND abs(epoch_us(p.received_at) - epoch_us(s.received_at)) <= 86400000000
GROUP BY s.row_no, job_id, skill_name, is_stored

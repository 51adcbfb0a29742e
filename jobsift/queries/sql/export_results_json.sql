SELECT request_id, page, page_size, least(count(id), 10000) AS total_hits,
       (SELECT count(*) FROM jobs) AS total_indexed_jobs,
       coalesce(list(id ORDER BY rank) FILTER ({{on_page}}), []) AS hit_ids,
       coalesce(list(display_title ORDER BY rank) FILTER ({{on_page}}), []) AS hit_titles
FROM {{paging}} LEFT JOIN {{ranked_hits}} USING (request_id)
GROUP BY request_id, page, page_size

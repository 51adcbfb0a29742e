SELECT request_id, page, page_size, total_hits, total_indexed_jobs,
       page >= 1 AND page_size >= 1 AND page::BIGINT * page_size < total_hits AS has_next_page,
       hit_ids, list_filter(hit_ids, lambda hit: NOT list_contains(old_ids, hit)) AS new_hit_ids
FROM {{after_load: {{changed_answers}}}}, (SELECT coalesce(list(id), []) AS old_ids FROM jobs)

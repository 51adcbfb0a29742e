SELECT request_id, coalesce(r.page, 1) AS page, least(coalesce(r.page_size, 20), 50) AS page_size
FROM search_requests r

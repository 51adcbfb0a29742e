FROM {{query_tokens: (SELECT request_id, {{rewrite: r.q}} AS q FROM search_requests r)}}

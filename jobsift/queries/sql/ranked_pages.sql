SELECT request_id, rank, (rank + 19) // 20 AS page_no, (rank - 1) % 20 + 1 AS position_on_page, id
FROM {{ranked_hits}}
WHERE rank <= 10000

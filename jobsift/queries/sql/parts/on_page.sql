page >= 1 AND page_size >= 1
AND rank > (page::BIGINT - 1) * page_size AND rank <= least(page::BIGINT * page_size, 10000)

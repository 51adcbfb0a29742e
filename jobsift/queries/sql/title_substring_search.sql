SELECT request_id, id, instr(lower(title), lower(q))::INT AS match_start, title
FROM search_requests JOIN jobs ON q <> '' AND contains(lower(title), lower(q))

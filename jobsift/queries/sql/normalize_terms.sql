SELECT id, {{rewrite: j.title}} AS title, {{rewrite: j.description}} AS description FROM jobs j

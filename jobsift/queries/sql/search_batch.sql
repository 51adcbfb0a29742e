SELECT request_id, rank, id, display_title, company_name
FROM {{ranked_hits}} JOIN {{paging}} USING (request_id)
WHERE {{on_page}}

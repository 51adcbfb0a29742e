SELECT id, display_title, company_name || ' — ' || coalesce(city, 'Location unspecified') AS summary_line,
       coalesce(nullif(concat_ws(', ', nullif(city, ''), nullif(state, '')), ''),
                'Location unspecified') AS detail_location,
       salary_label,
       if(work_type <> '', [replace(work_type, '_', ' ')], []) || if(remote_allowed, ['Remote'], []) AS tags,
       skills, coalesce(nullif(display_description, ''), 'No description provided.') AS description_text
FROM {{build_search_docs}} JOIN {{salary_labels}} USING (id)

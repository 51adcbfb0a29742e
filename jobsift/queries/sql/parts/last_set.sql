-- A column's value after the updates that are joined as u to the job j.
coalesce(last([u.$1] ORDER BY u.changed_at, u.change_id) FILTER (list_contains(u.set_columns, '$1')),
         any_value([j.$1]))[1]

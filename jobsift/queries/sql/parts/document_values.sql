UNPIVOT (SELECT id, to_json([COLUMNS(* EXCLUDE (id))])::TEXT FROM $1)
ON COLUMNS(* EXCLUDE (id)) INTO NAME field VALUE value

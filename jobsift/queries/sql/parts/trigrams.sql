list_distinct(flatten(list_transform(
  regexp_extract_all(lower(coalesce($1, '')), '[\p{L}\p{N}]+'),
  lambda word: list_transform(range(1, length(word) + 2),
                              lambda start: substr('  ' || word || ' ', start, 3)))))

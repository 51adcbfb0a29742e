regexp_extract_all(
  replace(lower(if(regexp_matches($1, '[\x{C0}-\x{17F}]'),
    array_to_string(list_transform(string_split($1, ''), lambda letter:
      if(unicode(letter) BETWEEN 192 AND 383, strip_accents(letter), letter)), ''),
    $1)), 'ß', 'ss'),
  '[\p{L}\p{N}]+')

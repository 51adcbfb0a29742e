-- From the column a to the column b. The function counts bytes, so wider characters get stand-ins.
CASE WHEN strlen(a || b) = length(a || b) THEN damerau_levenshtein(a, b) ELSE
  list_transform(
    [array_to_string(list_distinct(regexp_extract_all(a || b, '[^ -~]')), '')],
    lambda wide: damerau_levenshtein(
      translate(a, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ!#%&()*+,-./:;<=>?@'),
      translate(b, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ!#%&()*+,-./:;<=>?@')))[1]
END::INT

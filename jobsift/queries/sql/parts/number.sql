-- A number's sign, its digits and the position of its decimal point; null for anything else.
CASE WHEN regexp_full_match($1, '[\t-\r ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\t-\r ]*') THEN
  list_transform(
    [regexp_extract($1, '^[\t-\r ]*([+-]?)(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?',
                    ['sign', 'whole', 'fraction', 'exponent'])],
    lambda p: struct_pack(
      sign := if(p.sign = '-', -1, 1),
      digits := p.whole || p.fraction,
      point := length(p.whole)
               + least(greatest(coalesce(try_cast(p.exponent AS DOUBLE), 0), -999), 999)::INT))[1]
END

list_transform([{{number: $1}}], lambda n:
  CASE WHEN trim(substr(n.digits, greatest(n.point, 0) + 1), '0') = '' THEN
    try_cast(n.sign * try_cast('0' || rpad(n.digits, greatest(n.point, 0)::INT, '0') AS HUGEINT)
             AS BIGINT)
  END)[1]

list_transform(
  list_transform([{{number: $1}}], lambda n:
    n.sign * try_cast('0' || rpad(n.digits, greatest(n.point, 0)::INT, '0') AS HUGEINT)),
  lambda ms: CASE WHEN ms BETWEEN -62135596800000 AND 253402300799999
                  THEN make_timestamptz(ms::BIGINT * 1000) END)[1]

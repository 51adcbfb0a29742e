list_transform([{{number: $1}}], lambda n:
  (try_cast(n.sign * (
     (try_cast('0' || rpad(n.digits, greatest(n.point + 7, 0)::INT, '0') AS HUGEINT) + 5) // 10
   ) AS DECIMAL(24, 0)) * 0.000001)::DECIMAL(24, 6))[1]

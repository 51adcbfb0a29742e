SELECT '$1' AS table_name, column_name, counts[1] AS row_count, counts[2] AS null_count,
       counts[3] AS empty_count, 0::BIGINT AS mismatches
FROM (
  UNPIVOT (SELECT [count(*), count(*) - count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR = '', false))]
           FROM $1)
  ON COLUMNS(*) INTO NAME column_name VALUE counts
)

-- What becomes of rows that are inserted one by one.
SELECT row_no, id,
       CASE WHEN has_null THEN 'not_null'
            WHEN is_stored OR row_no > min(if(has_null OR is_orphan, NULL, row_no))
                                       OVER (PARTITION BY key) THEN 'exists'
            WHEN is_orphan THEN 'foreign_key'
            ELSE 'inserted' END AS outcome
FROM $1

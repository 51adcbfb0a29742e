-- The first ten tokens of each row of a table with request_id and a rewritten q.
SELECT request_id, generate_subscripts(kept, 1)::INT AS token_no, unnest(kept) AS token,
       len(kept) AS token_count,
       generate_subscripts(kept, 1) = len(kept) AND regexp_matches(q, '[\p{L}\p{N}]$') AS half_typed
FROM (SELECT request_id, q, {{tokens: q}}[1:10] AS kept FROM $1)

WITH typed AS {{request_tokens}}, found AS {{occurrences}}
SELECT request_id, token_no, token, term, distance FROM {{token_matches}}

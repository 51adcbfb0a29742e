regexp_extract_all(lower($1), '[^\t-\r\p{Z}\x{FEFF}]+')

-- Each data record of the files of one feed, as a list of fields beside the file's header.
WITH records AS (
  SELECT file_id, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line
  FROM (SELECT file_id, regexp_extract_all(content, '(?:[^"\r\n]|"[^"]*")+') AS lines
        FROM csv_files WHERE feed = $1)
), split AS (
  SELECT file_id, record_no,
         list_transform(regexp_extract_all(',' || line, ',((?:[^",]|"[^"]*")*)', 1), lambda field:
           if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) AS fields
  FROM records
)
SELECT r.file_id, r.record_no, r.fields, h.fields AS header,
       row_number() OVER (ORDER BY r.file_id, r.record_no) AS row_no
FROM split r JOIN split h ON h.file_id = r.file_id AND h.record_no = 0
WHERE r.record_no > 0

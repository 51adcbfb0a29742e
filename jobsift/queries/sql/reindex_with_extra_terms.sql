WITH RECURSIVE rules AS (
  SELECT row_number() OVER (ORDER BY length(term) DESC, built_in_no, term) AS rule_no, term,
         '(?i)(^|[\t-\r\p{Z}\x{FEFF}])' || regexp_escape(term)
           || '($|[\t-\r\p{Z}\x{FEFF}.,;:!?)])' AS pattern,
         '\1' || replace(token, '\', '\\') || '\2' AS replacement
  FROM (
    FROM (VALUES (1, 'objective-c', 'objectivec'), (2, 'asp.net', 'aspdotnet'),
                 (3, 'node.js', 'nodejs'), (4, 'next.js', 'nextjs'), (5, 'vue.js', 'vuejs'),
                 (6, 'c/c++', 'c cpp'), (7, '.net', 'dotnet'), (8, 'c++', 'cpp'),
                 (9, 'c#', 'csharp'), (10, 'f#', 'fsharp')) built_in (built_in_no, term, token)
    UNION ALL SELECT 11, term, token FROM extra_terms WHERE term <> ''
  )
), texts AS (
  SELECT id, 'title' AS field, title AS original FROM jobs
  UNION ALL SELECT id, 'description', coalesce(description, '') FROM jobs
  UNION ALL SELECT id, 'skill', skill_name FROM jobs JOIN job_skills ON job_id = id
), steps AS (
  SELECT *, original AS text, 0::BIGINT AS done FROM texts
  UNION ALL
  -- A match uses up the white space after it, so neighbouring matches need a second pass.
  SELECT id, field, original,
         CASE WHEN contains(lower(text), lower(term))
              THEN regexp_replace(regexp_replace(text, pattern, replacement, 'g'),
                                  pattern, replacement, 'g')
              ELSE text END,
         rule_no
  FROM steps JOIN rules ON rule_no = done + 1
)
SELECT id, any_value(text) FILTER (field = 'title') AS title,
       coalesce(list(text ORDER BY original) FILTER (field = 'skill'), []) AS skills,
       any_value(text) FILTER (field = 'description') AS description
FROM steps
WHERE done = (SELECT count(*) FROM rules)
GROUP BY id
HAVING bool_or(text <> {{rewrite: original}})

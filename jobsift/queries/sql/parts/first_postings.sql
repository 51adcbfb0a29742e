SELECT * FROM {{annualized: {{conform_postings}}}}
WHERE id IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY id)

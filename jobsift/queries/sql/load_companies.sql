SELECT *, false AS is_new FROM companies
UNION ALL
SELECT id, coalesce(name, 'Unknown'), city, state, country, NULL, true
FROM (SELECT *, {{whole: company_id}} AS id FROM company_feed) ANTI JOIN companies USING (id)
WHERE id IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY id)

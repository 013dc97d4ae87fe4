SELECT DISTINCT key AS registry_id, year, quarter, account, description, opening_amount, amount
FROM typed_lines
WHERE key IS NOT NULL

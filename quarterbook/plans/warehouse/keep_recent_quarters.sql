SELECT id, registry_id, year, quarter, amount
FROM expenses
WHERE year * 10 + quarter IN (20234, 20241, 20242)

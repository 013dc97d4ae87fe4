SELECT registry_id, year, quarter, closing AS amount
FROM typed_lines
WHERE expense

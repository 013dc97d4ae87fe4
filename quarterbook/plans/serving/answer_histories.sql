SELECT registry_id,
       row_number() OVER (PARTITION BY registry_id
                          ORDER BY year DESC, quarter DESC, id) AS position,
       id, year, quarter, amount
FROM expenses
WHERE registry_id IN (SELECT insurer_ref FROM api_requests WHERE route = 'history')

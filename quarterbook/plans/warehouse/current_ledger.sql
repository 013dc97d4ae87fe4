SELECT min(line_id) AS line_id, key AS registry_id, year, quarter, account, description,
       opening AS opening_amount, closing AS amount, count(*) AS copies
FROM statement_lines AS line
GROUP BY key, year, quarter, account, description, line.opening_amount, line.amount, opening,
         closing

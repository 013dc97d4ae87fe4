SELECT (row_number() OVER (ORDER BY avg(amount) DESC NULLS LAST, legal_name))::INTEGER AS position,
       legal_name, avg(amount) AS mean_amount
FROM known_lines
GROUP BY legal_name
QUALIFY position <= 5

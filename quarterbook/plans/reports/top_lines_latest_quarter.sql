SELECT (row_number() OVER (ORDER BY amount DESC NULLS LAST, id))::INTEGER AS position, id,
       legal_name, amount
FROM known_lines
WHERE year * 10 + quarter = (SELECT max(year * 10 + quarter) FROM expenses)
QUALIFY position <= 10

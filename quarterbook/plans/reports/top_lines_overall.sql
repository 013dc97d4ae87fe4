SELECT (row_number() OVER (ORDER BY amount DESC NULLS LAST, id))::INTEGER AS position, id,
       legal_name, amount
FROM known_lines
QUALIFY position <= 3

SELECT state, sum(amount)::DECIMAL(25, 2) AS total,
       (row_number() OVER (ORDER BY sum(amount) DESC NULLS LAST, state))::INTEGER AS position
FROM known_lines
WHERE year = (SELECT max(year) FROM expenses)
GROUP BY state

WITH titles AS (
    SELECT code, description AS usual_title, expense
    FROM typed_lines
    WHERE trim(description, ' ') <> ''
    GROUP BY code, description, expense
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, description) = 1
)
SELECT code AS account, usual_title, year, quarter, count(*) AS lines,
       sum(closing)::DECIMAL(25, 2) AS total
FROM typed_lines AS line JOIN titles USING (code)
WHERE titles.expense AND NOT line.expense
GROUP BY ALL

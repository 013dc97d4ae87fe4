WITH fresh AS (
    SELECT key AS registry_id, year, quarter, closing AS amount
    FROM typed_lines
    WHERE expense AND key IS NOT NULL AND year = 2024 AND quarter IN (2, 3, 4)
)
SELECT year, quarter, reloaded, count(*) AS lines, count(DISTINCT registry_id) AS insurers,
       sum(amount)::DECIMAL(25, 2) AS total
FROM (
    SELECT *, true AS reloaded FROM fresh
    UNION ALL
    SELECT registry_id, year, quarter, amount, false FROM expenses
    ANTI JOIN fresh USING (year, quarter)
)
GROUP BY ALL

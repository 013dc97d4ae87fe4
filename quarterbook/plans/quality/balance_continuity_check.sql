WITH balances AS (
    SELECT key, year, quarter, code, coalesce(sum(opening), 0)::DECIMAL(25, 2) AS opened,
           coalesce(sum(closing), 0)::DECIMAL(25, 2) AS closed
    FROM statement_lines GROUP BY ALL
)
SELECT key AS registry_id, year, this.quarter, code AS account, this.opened AS opening_total,
       earlier.closed AS previous_closing
FROM balances AS this JOIN balances AS earlier USING (key, year, code)
WHERE earlier.quarter = this.quarter - 1 AND this.opened <> earlier.closed

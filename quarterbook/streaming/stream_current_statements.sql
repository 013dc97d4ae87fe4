SELECT key AS registry_id, year, quarter, landed_at, count(*) FILTER (expense) AS lines,
       coalesce(sum(closing) FILTER (expense), 0)::DECIMAL(25, 2) AS total
FROM statement_lines
GROUP BY ALL

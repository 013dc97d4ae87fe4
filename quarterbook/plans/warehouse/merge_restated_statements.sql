WITH before_merge AS (
    SELECT registry_id, year, quarter, count(*) AS old_lines, sum(amount) AS old_total
    FROM expenses GROUP BY ALL
), delivered AS (
    SELECT key AS registry_id, year, quarter, count(*) FILTER (expense) AS new_lines,
           sum(closing) FILTER (expense) AS new_total
    FROM statement_lines GROUP BY ALL
)
SELECT registry_id, year, quarter,
       CASE WHEN new_lines IS NULL THEN 'kept' WHEN old_lines IS NULL THEN 'inserted'
            ELSE 'replaced' END AS origin,
       coalesce(new_lines, old_lines) AS lines,
       if(new_lines IS NULL, old_total, new_total)::DECIMAL(25, 2) AS total
FROM before_merge FULL JOIN delivered USING (registry_id, year, quarter)
WHERE coalesce(new_lines, old_lines) > 0

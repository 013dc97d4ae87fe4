WITH balances AS (
    SELECT delivery_id, key, code, coalesce(sum(closing), 0)::DECIMAL(25, 2) AS total
    FROM typed_lines WHERE key IS NOT NULL AND code IS NOT NULL GROUP BY ALL
), families AS (
    SELECT delivery_id, key AS registry_id, above.code AS account, above.total AS stated_total,
           below.total AS child_total
    FROM balances AS below JOIN balances AS above USING (delivery_id, key)
    WHERE starts_with(below.code, above.code) AND below.code <> above.code
    QUALIFY row_number()
      OVER (PARTITION BY delivery_id, key, below.code ORDER BY length(above.code) DESC) = 1
)
SELECT delivery_id, registry_id, account, stated_total,
       sum(child_total)::DECIMAL(25, 2) AS children_total, count(*) AS children
FROM families
GROUP BY ALL
HAVING stated_total <> sum(child_total)

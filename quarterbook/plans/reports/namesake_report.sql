SELECT registry_id, legal_name, count(*) OVER same_name AS namesakes, total,
       (sum(total) OVER same_name)::DECIMAL(25, 2) AS name_total,
       total::DOUBLE / nullif(sum(total) OVER same_name, 0)::DOUBLE AS share
FROM (
    SELECT registry_id, legal_name, coalesce(sum(amount), 0)::DECIMAL(25, 2) AS total
    FROM insurers LEFT JOIN expenses USING (registry_id) GROUP BY ALL
)
WINDOW same_name AS (PARTITION BY legal_name)
QUALIFY namesakes > 1

SELECT *, lines / sum(lines) OVER (PARTITION BY account) AS share
FROM (
    SELECT code AS account,
           CASE WHEN description IS NULL THEN 'no_description'
                WHEN description ILIKE '%evento%' THEN 'EVENTO'
                WHEN description ILIKE '%sinistro%' THEN 'SINISTRO'
                WHEN description ILIKE '%despesa%' THEN 'DESPESA'
                ELSE 'no_keyword' END AS outcome,
           count(*) AS lines, sum(closing)::DECIMAL(25, 2) AS total
    FROM typed_lines GROUP BY ALL
)

SELECT *, claims::DOUBLE / nullif(premiums, 0)::DOUBLE AS ratio
FROM (
    SELECT coalesce(entry.modality, 'Desconhecida') AS modality, year, quarter,
           coalesce(sum(closing) FILTER (code = '41'), 0)::DECIMAL(25, 2) AS claims,
           coalesce(sum(closing) FILTER (code = '31'), 0)::DECIMAL(25, 2) AS premiums
    FROM statement_lines AS line
    LEFT JOIN keyed_registry AS entry ON entry.key = line.key AND entry.place = 1
    WHERE code IN ('41', '31')
    GROUP BY ALL
)

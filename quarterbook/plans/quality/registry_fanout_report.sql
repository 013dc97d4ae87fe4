SELECT key AS registry_id, registry_rows, variants, count(line_id) AS lines,
       count(line_id) * (registry_rows - 1) AS extra_lines,
       (coalesce(sum(closing), 0) * (registry_rows - 1))::DECIMAL(25, 2) AS extra_total
FROM (
    SELECT key, count(*) AS registry_rows,
           count(DISTINCT [cnpj, legal_name, modality, state]) AS variants
    FROM keyed_registry GROUP BY key HAVING count(*) > 1
)
LEFT JOIN (SELECT * FROM typed_lines WHERE expense) USING (key)
GROUP BY key, registry_rows, variants

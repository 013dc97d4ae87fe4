SELECT source_table, spelling, key AS registry_id, count(*) AS occurrences
FROM (
    SELECT 'ledger_lines' AS source_table, registry_id AS spelling FROM ledger_lines
    UNION ALL
    SELECT 'insurer_registry', registry_id FROM insurer_registry
)
LEFT JOIN key_of_spelling USING (spelling)
WHERE key IS NULL OR key <> spelling
GROUP BY ALL

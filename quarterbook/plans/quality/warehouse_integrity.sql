SELECT 'orphan_expenses' AS rule, registry_id, count(*) AS offending_rows
FROM expenses ANTI JOIN insurers USING (registry_id) GROUP BY registry_id
UNION ALL SELECT 'unused_insurer', registry_id, 1 FROM insurers
          ANTI JOIN expenses USING (registry_id)
UNION ALL SELECT 'long_registry_id', registry_id, 1 FROM insurers WHERE length(registry_id) > 20
UNION ALL SELECT 'long_cnpj', registry_id, 1 FROM insurers WHERE length(cnpj) > 20
UNION ALL SELECT 'long_legal_name', registry_id, 1 FROM insurers WHERE length(legal_name) > 255
UNION ALL SELECT 'long_modality', registry_id, 1 FROM insurers WHERE length(modality) > 100
UNION ALL SELECT 'long_state', registry_id, 1 FROM insurers WHERE length(state) > 2

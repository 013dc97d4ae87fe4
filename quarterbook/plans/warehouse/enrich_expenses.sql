SELECT line.line_id, entry.row_no AS registry_row, line.key AS registry_id, line.year, line.quarter,
       line.closing AS amount, entry.cnpj,
       coalesce(entry.legal_name, 'DESCONHECIDO') AS legal_name,
       coalesce(entry.modality, 'Desconhecida') AS modality,
       coalesce(entry.state, 'IND') AS state,
       coalesce(checked.cnpj_valid, false) AS cnpj_valid
FROM typed_lines AS line
LEFT JOIN keyed_registry AS entry ON entry.key = line.key
LEFT JOIN validate_tax_ids AS checked ON checked.row_no = entry.row_no
WHERE line.expense AND line.key IS NOT NULL

SELECT id, nullif(registry_id, '') AS registry_id, year, quarter, amount, nullif(cnpj, '') AS cnpj,
       nullif(legal_name, '') AS legal_name, nullif(modality, '') AS modality,
       nullif(state, '') AS state
FROM known_lines

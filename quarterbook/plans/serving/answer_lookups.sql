SELECT request_id, registry_id IS NOT NULL AS found, registry_id, cnpj, legal_name, modality, state
FROM (SELECT request_id, regexp_replace(insurer_ref, '[./-]', '', 'g') AS wanted FROM api_requests
      WHERE route = 'lookup')
LEFT JOIN insurers ON wanted = cnpj OR wanted = registry_id
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY registry_id) = 1

SELECT registry_id, cnpj, legal_name, modality, state
FROM insurers
WHERE translate(legal_name, 'SADELT', 'sadelt') LIKE '%sa_de%ltda%'
   OR translate(cnpj, 'SADELT', 'sadelt') LIKE '%sa_de%ltda%'

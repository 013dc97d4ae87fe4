WITH listed AS (
    SELECT key AS registry_id, cnpj, coalesce(legal_name, 'DESCONHECIDO') AS legal_name,
           coalesce(modality, 'Desconhecida') AS modality, coalesce(state, 'IND') AS state
    FROM keyed_registry WHERE place = 1
)
SELECT listed.*,
       CASE WHEN held.registry_id IS NULL THEN 'inserted'
            WHEN held.cnpj IS NOT DISTINCT FROM listed.cnpj AND held.legal_name = listed.legal_name
                 AND held.modality = listed.modality AND held.state = listed.state THEN 'unchanged'
            ELSE 'updated' END AS action
FROM listed LEFT JOIN insurers AS held ON held.registry_id = listed.registry_id
UNION ALL
SELECT registry_id, cnpj, legal_name, modality, state, 'retained'
FROM insurers ANTI JOIN listed USING (registry_id)

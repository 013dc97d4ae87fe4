SELECT registry_id, cnpj, legal_name, modality, state, coalesce(quarters, []) AS history
FROM insurers
LEFT JOIN (
    SELECT registry_id,
           list({'year': year, 'quarter': quarter, 'lines': lines, 'total': total}
                ORDER BY year DESC, quarter DESC) AS quarters
    FROM (SELECT registry_id, year, quarter, count(*) AS lines, sum(amount)::DECIMAL(25, 2) AS total
          FROM expenses GROUP BY ALL)
    GROUP BY registry_id
) USING (registry_id)

-- The published fact, less its ids, joined to the published dimension.
SELECT registry_id, year, quarter, amount,
       first_value(cnpj) OVER insurer AS cnpj,
       first_value(legal_name) OVER insurer AS legal_name,
       first_value(modality) OVER insurer AS modality,
       first_value(state) OVER insurer AS state
FROM enrich_expenses
WINDOW insurer AS (PARTITION BY registry_id ORDER BY registry_row)

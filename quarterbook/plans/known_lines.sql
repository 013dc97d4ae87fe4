-- The stored expense lines of known insurers, with the insurer's attributes.
SELECT id, registry_id, year, quarter, amount, cnpj, legal_name, modality, state
FROM expenses JOIN insurers USING (registry_id)

-- The quarterly totals of known insurers.
SELECT registry_id, legal_name, modality, state, year, quarter, sum(amount)::DECIMAL(25, 2) AS total
FROM known_lines
GROUP BY ALL

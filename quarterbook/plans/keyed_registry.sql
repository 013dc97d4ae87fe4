-- The registry rows that have a key, each with its place among the rows of that key.
SELECT key, row_no, cnpj, legal_name, modality, state,
       row_number() OVER (PARTITION BY key ORDER BY row_no) AS place
FROM insurer_registry JOIN key_of_spelling ON spelling = registry_id
WHERE key IS NOT NULL

WITH holders AS (
    SELECT regexp_replace(cnpj, '[^0-9]', '', 'g') AS digits, key AS registry_id, legal_name
    FROM keyed_registry
    WHERE place = 1
), shared AS (
    SELECT digits, count(*) AS holders, count(DISTINCT legal_name) AS names
    FROM holders
    WHERE length(digits) = 14 AND digits <> repeat(digits[1], 14)
    GROUP BY digits
    HAVING count(*) > 1
)
SELECT digits, registry_id, legal_name, shared.holders, names
FROM holders JOIN shared USING (digits)

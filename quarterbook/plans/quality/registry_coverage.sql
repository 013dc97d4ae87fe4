WITH spending AS (SELECT * FROM typed_lines WHERE expense AND key IS NOT NULL)
SELECT key AS registry_id, 'unregistered' AS status, NULL::VARCHAR AS legal_name, count(*) AS lines,
       coalesce(sum(closing), 0)::DECIMAL(25, 2) AS total
FROM spending ANTI JOIN keyed_registry USING (key)
GROUP BY key
UNION ALL
SELECT key, 'no_expenses', legal_name, 0, 0
FROM keyed_registry ANTI JOIN spending USING (key)
WHERE place = 1

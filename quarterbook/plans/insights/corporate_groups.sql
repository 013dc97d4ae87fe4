WITH RECURSIVE traits AS (
    SELECT key, 'name ' || nullif(lower(trim(legal_name, ' ')), '') AS trait FROM keyed_registry
    UNION
    SELECT key, 'root ' || digits[1:8]
    FROM keyed_registry JOIN validate_tax_ids USING (row_no)
    WHERE length(digits) = 14 AND digits <> repeat(digits[1], 14)
), reach(key, reached) AS (
    SELECT key, key FROM keyed_registry
    UNION
    SELECT reach.key, there.key
    FROM reach JOIN traits AS here ON here.key = reach.reached
    JOIN traits AS there ON there.trait = here.trait
)
SELECT key AS registry_id, min(reached) AS group_id, count(*) AS group_size,
       coalesce(sum(total), 0)::DECIMAL(25, 2) AS group_total
FROM reach LEFT JOIN (SELECT registry_id AS reached, sum(amount) AS total FROM expenses
                      GROUP BY ALL) USING (reached)
GROUP BY key

-- Every raw registry number that has a key, with that key.
SELECT spelling,
       TRY_CAST(trunc(TRY_CAST(
           regexp_replace(regexp_replace(bare, '\.[0-9]+$', '.0'), '(\.0*[0-9]{19})[0-9]+', '\1')
           AS DECIMAL(38, 19)
       )) AS BIGINT)::VARCHAR AS key
FROM (
    SELECT registry_id AS spelling, trim(registry_id, E' \t\n\r\f' || chr(11)) AS bare
    FROM (SELECT registry_id FROM ledger_lines UNION SELECT registry_id FROM insurer_registry)
)
WHERE regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')

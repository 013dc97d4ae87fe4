-- Every raw amount that is a number, with its value in cents (null if too large) and unrounded.
SELECT text, TRY_CAST(round(exact, 2) AS DECIMAL(15, 2)) AS value, exact
FROM (
    SELECT text,
           replace(replace(trim(text, E' \t\n\r\f' || chr(11)), '.', ''), ',', '.') AS number,
           TRY_CAST(number AS DECIMAL(38, 20)) AS exact
    FROM (SELECT amount AS text FROM ledger_lines UNION SELECT opening_amount FROM ledger_lines)
)
WHERE regexp_full_match(number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')

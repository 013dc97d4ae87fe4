WITH stripped AS (
    SELECT row_no, cnpj, regexp_replace(coalesce(cnpj, ''), '[^0-9]', '', 'g') AS digits
    FROM insurer_registry
), weighed AS (
    -- From the right, the weights run from 2 to 9 and start over.
    SELECT *,
           list_sum([TRY_CAST(digits[i] AS INTEGER) * ((12 - i) % 8 + 2)
                     FOR i IN range(1, 13)]) % 11 AS first_rest,
           list_sum([TRY_CAST(digits[i] AS INTEGER) * ((13 - i) % 8 + 2)
                     FOR i IN range(1, 14)]) % 11 AS second_rest
    FROM stripped
), judged AS (
    SELECT *,
           CASE WHEN cnpj IS NULL THEN 'missing'
                WHEN length(digits) <> 14 THEN 'length'
                WHEN digits[13] <> if(first_rest < 2, 0, 11 - first_rest)::VARCHAR
                    THEN 'first_digit'
                WHEN digits[14] <> if(second_rest < 2, 0, 11 - second_rest)::VARCHAR
                    THEN 'second_digit'
                ELSE 'ok' END AS reason
    FROM weighed
)
SELECT row_no, cnpj, digits, reason = 'ok' AS cnpj_valid, reason FROM judged

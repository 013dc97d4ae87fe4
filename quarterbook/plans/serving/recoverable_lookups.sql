WITH missed AS (
    SELECT DISTINCT request_id, insurer_ref,
           regexp_replace(insurer_ref, '[\s\v]', '', 'g') AS unspaced,
           regexp_replace(insurer_ref, '[^0-9]', '', 'g') AS digits
    FROM api_requests JOIN answer_lookups USING (request_id)
    WHERE NOT found
), readings AS (
    SELECT *, 1 AS reading, unspaced AS number FROM missed
    UNION ALL
    SELECT *, 2, regexp_replace(unspaced, '\.0$', '') FROM missed
), candidates AS (
    SELECT request_id, insurer_ref, 'cnpj' AS matched_on, registry_id, 0 AS reading
    FROM missed JOIN insurers ON digits = regexp_replace(cnpj, '[^0-9]', '', 'g')
    WHERE length(digits) = 14
    UNION ALL
    SELECT request_id, insurer_ref, 'registry_id', registry_id, reading
    FROM readings JOIN insurers
      ON ltrim(translate(number, './-', ''), '0') = ltrim(registry_id, '0')
    WHERE regexp_full_match(translate(number, './-', ''), '[0-9]+')
)
SELECT * EXCLUDE (reading) FROM candidates
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY reading, registry_id) = 1

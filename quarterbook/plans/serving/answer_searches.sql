WITH searches AS (
    SELECT DISTINCT request_id, coalesce(search_term, '') AS term,
           TRY_CAST(regexp_extract(coalesce(page, '1'), '^[0-9]{1,9}$') AS BIGINT) AS number,
           TRY_CAST(regexp_extract(coalesce(page_size, '10'), '^[0-9]{1,9}$') AS BIGINT) AS size
    FROM api_requests WHERE route = 'search'
), patterns AS (
    SELECT DISTINCT term,
           '%' || translate(term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
             || '%' AS pattern
    FROM searches
), texts AS (
    SELECT registry_id,
           translate(unnest([legal_name, cnpj]), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS text
    FROM insurers
), hits AS (
    SELECT term, list(DISTINCT registry_id ORDER BY registry_id) AS found
    FROM patterns JOIN texts ON text LIKE pattern
    GROUP BY term
)
SELECT request_id, valid, if(valid, len(ids), NULL) AS total,
       if(valid, ceil(len(ids) / size)::BIGINT, NULL) AS total_pages,
       if(valid, ids[(number - 1) * size + 1 : number * size], NULL) AS registry_ids
FROM (
    SELECT *, coalesce(number >= 1 AND size >= 1, false) AS valid, coalesce(found, []) AS ids
    FROM searches LEFT JOIN hits USING (term)
)

WITH terms AS (
    SELECT DISTINCT coalesce(search_term, '') AS search_term
    FROM api_requests WHERE route = 'search'
), texts AS (
    SELECT {'registry_id': registry_id, 'cnpj': cnpj, 'legal_name': legal_name,
            'modality': modality, 'state': state} AS insurer,
           translate(unnest([legal_name, cnpj]), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS text
    FROM insurers
), hits AS (
    SELECT search_term, list(DISTINCT insurer ORDER BY insurer) AS found
    FROM terms JOIN texts ON text LIKE '%' || translate(search_term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                       'abcdefghijklmnopqrstuvwxyz') || '%'
    GROUP BY search_term
), counted AS (
    SELECT search_term, coalesce(found, []) AS found, coalesce(len(found), 0) AS total,
           (total + 9) // 10 AS total_pages
    FROM terms LEFT JOIN hits USING (search_term)
)
SELECT search_term, page, total, total_pages, found[page * 10 - 9 : page * 10] AS insurers
FROM (SELECT *, unnest(generate_series(1, greatest(total_pages, 1))) AS page FROM counted)

WITH spelled AS (
    SELECT DISTINCT legal_name,
           upper(regexp_replace(strip_accents(legal_name), '[^A-Za-z0-9]', '', 'g')) AS word
    FROM insurer_registry
)
SELECT a.legal_name AS name_a, b.legal_name AS name_b,
       levenshtein(a.word, b.word)::INTEGER AS distance
FROM spelled AS a
JOIN spelled AS b ON a.legal_name < b.legal_name AND abs(length(a.word) - length(b.word)) <= 2
WHERE a.word <> '' AND b.word <> '' AND levenshtein(a.word, b.word) <= 2

SELECT *, row_number() OVER ranking AS position,
       (sum(total) OVER ranking)::DECIMAL(25, 2) AS running_total,
       (sum(total) OVER ranking)::DOUBLE / (sum(total) OVER ())::DOUBLE AS running_share
FROM (SELECT registry_id, legal_name, sum(amount)::DECIMAL(25, 2) AS total FROM known_lines
      GROUP BY ALL)
WHERE total > 0
WINDOW ranking AS (ORDER BY total DESC, registry_id)

SELECT registry_id, cnpj, legal_name, state, skipped // 10 + 1 AS page,
       (skipped % 10 + 1)::INTEGER AS position, total, ceil(total / 10)::BIGINT AS total_pages
FROM (SELECT *, row_number() OVER (ORDER BY registry_id) - 1 AS skipped, count(*) OVER () AS total
      FROM insurers)

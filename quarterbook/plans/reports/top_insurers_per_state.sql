SELECT state, year, quarter,
       (row_number()
        OVER (PARTITION BY state, year, quarter
              ORDER BY total DESC NULLS LAST, registry_id))::INTEGER AS position,
       registry_id, legal_name, total
FROM known_quarters
QUALIFY position <= 5

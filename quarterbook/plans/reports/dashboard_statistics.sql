SELECT coalesce(position, 0)::INTEGER AS position, legal_name, total, grand_total, line_mean,
       (SELECT count(*) FROM insurers) AS insurer_count
FROM (SELECT coalesce(sum(amount), 0)::DECIMAL(25, 2) AS grand_total,
      coalesce(avg(amount), 0) AS line_mean FROM expenses)
LEFT JOIN (
    SELECT legal_name, sum(amount)::DECIMAL(25, 2) AS total,
           row_number() OVER (ORDER BY sum(amount) DESC NULLS LAST, legal_name) AS position
    FROM known_lines GROUP BY legal_name
) ON position <= 5

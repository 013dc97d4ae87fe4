SELECT year, quarter, coalesce(insurers.state, 'IND') AS state, count(*) AS lines,
       coalesce(sum(closing), 0)::DECIMAL(25, 2) AS total, coalesce(avg(closing), 0) AS line_mean
FROM typed_lines LEFT JOIN insurers ON insurers.registry_id = key
WHERE expense AND key IS NOT NULL
GROUP BY ALL

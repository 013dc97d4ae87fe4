SELECT state, modality, year, quarter, count(*) AS lines, count(DISTINCT registry_id) AS insurers,
       sum(amount)::DECIMAL(25, 2) AS total, avg(amount) AS line_mean
FROM known_lines
GROUP BY CUBE (state, modality), ROLLUP (year, quarter)
HAVING count(*) > 0

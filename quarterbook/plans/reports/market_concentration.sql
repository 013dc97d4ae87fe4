SELECT state, year, quarter, count(*) AS insurers, sum(total)::DECIMAL(25, 2) AS total,
       list_sum(max(share, 5)) AS top5_share, sum(share * share) AS hhi
FROM (
    SELECT *, total::DOUBLE / (sum(total) OVER (PARTITION BY state, year, quarter))::DOUBLE AS share
    FROM known_quarters WHERE total > 0
)
GROUP BY ALL

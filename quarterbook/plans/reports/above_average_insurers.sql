SELECT registry_id, count_if(above)::INTEGER AS quarters_above, sum(spent)::DECIMAL(25, 2) AS total
FROM (
    SELECT registry_id, sum(amount) AS spent,
           sum(amount) * count(*) OVER market > sum(sum(amount)) OVER market AS above
    FROM expenses
    WHERE amount IS NOT NULL
      AND year * 4 + quarter >= (SELECT max(year * 4 + quarter) - 2 FROM expenses)
    GROUP BY registry_id, year, quarter
    WINDOW market AS (PARTITION BY year, quarter)
)
GROUP BY registry_id
HAVING count_if(above) >= 2

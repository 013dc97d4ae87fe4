WITH present AS (
    SELECT DISTINCT registry_id, year * 4 + quarter - 1 AS period FROM expenses
), expected AS (
    SELECT registry_id,
           unnest(generate_series(min(period), (SELECT max(period) FROM present))) AS period
    FROM present GROUP BY registry_id
), missed AS (
    SELECT *, period - row_number() OVER (PARTITION BY registry_id ORDER BY period) AS run
    FROM expected ANTI JOIN present USING (registry_id, period)
)
SELECT registry_id, (min(period) // 4)::INTEGER AS from_year,
       (min(period) % 4 + 1)::INTEGER AS from_quarter,
       count(*)::INTEGER AS quarters, max(period) = (SELECT max(period) FROM present) AS ongoing
FROM missed
GROUP BY registry_id, run

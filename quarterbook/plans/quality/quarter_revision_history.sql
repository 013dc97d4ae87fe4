WITH keyed AS (
    SELECT *, make_timestamp(epoch_us(landed_at))::DATE AS landed_on
    FROM typed_lines WHERE key IS NOT NULL
), known AS (
    SELECT keyed.*, known_on, landed_at = max(landed_at) OVER filer AS current,
           min(landed_at) OVER filer < max(landed_at) OVER filer AS again
    FROM keyed JOIN (SELECT DISTINCT year, quarter, landed_on AS known_on FROM keyed)
        USING (year, quarter)
    WHERE landed_on <= known_on
    WINDOW filer AS (PARTITION BY key, year, quarter, known_on)
), days AS (
    SELECT year, quarter, known_on, count(DISTINCT key) AS insurers,
           count(DISTINCT key) FILTER (again) AS refiled,
           count(*) FILTER (current AND expense) AS lines,
           coalesce(sum(closing) FILTER (current AND expense), 0)::DECIMAL(25, 2) AS total
    FROM known GROUP BY ALL
)
SELECT *, total::DOUBLE / nullif(arg_max(total, known_on) OVER whole, 0)::DOUBLE AS share_of_final
FROM days
WINDOW whole AS (PARTITION BY year, quarter)

WITH lines AS (
    SELECT *, min(landed_at) OVER filing AS earliest, max(landed_at) OVER filing AS latest
    FROM typed_lines WHERE key IS NOT NULL
    WINDOW filing AS (PARTITION BY key, year, quarter)
), sides AS (
    SELECT key, year, quarter, code, landed_at = latest AS is_last,
           coalesce(sum(closing), 0)::DECIMAL(25, 2) AS total
    FROM lines WHERE earliest < latest AND landed_at IN (earliest, latest) AND code IS NOT NULL
    GROUP BY ALL
)
SELECT key AS registry_id, year, quarter, code AS account,
       CASE WHEN was.total IS NULL THEN 'added' WHEN now.total IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       was.total AS first_total, now.total AS last_total
FROM (SELECT * FROM sides WHERE NOT is_last) AS was
FULL JOIN (SELECT * FROM sides WHERE is_last) AS now USING (key, year, quarter, code)
WHERE was.total IS DISTINCT FROM now.total

WITH keyed AS (
    SELECT * FROM typed_lines WHERE expense AND key IS NOT NULL
), staged AS (
    SELECT 'raw' AS stage, year, quarter, line_id, closing FROM typed_lines
    UNION ALL SELECT 'consolidated', year, quarter, line_id, closing FROM typed_lines WHERE expense
    UNION ALL SELECT 'keyed', year, quarter, line_id, closing FROM keyed
    UNION ALL SELECT 'unmatched', year, quarter, line_id, closing FROM keyed
              ANTI JOIN keyed_registry USING (key)
    UNION ALL SELECT 'enriched', year, quarter, line_id, closing FROM keyed
              LEFT JOIN keyed_registry USING (key)
), grid AS (
    SELECT year, quarter, unnest(['raw', 'consolidated', 'keyed', 'unmatched', 'enriched']) AS stage
    FROM (SELECT DISTINCT year, quarter FROM ledger_lines)
)
SELECT year, quarter, stage, count(line_id) AS lines,
       count(line_id) - count(closing) AS null_amounts,
       coalesce(sum(closing), 0)::DECIMAL(25, 2) AS total
FROM grid LEFT JOIN staged USING (year, quarter, stage)
GROUP BY ALL

SELECT key AS registry_id, year, quarter,
       coalesce(sum(closing), 0)::DECIMAL(25, 2) AS matched_total,
       coalesce(sum(closing) FILTER (leaf), 0)::DECIMAL(25, 2) AS leaf_total,
       count(*) FILTER (leaf) AS leaf_lines
FROM (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM statement_lines AS below
        WHERE below.expense AND below.key = line.key AND below.year = line.year
          AND below.quarter = line.quarter
          AND starts_with(below.code, line.code) AND below.code <> line.code
    ) AS leaf
    FROM statement_lines AS line WHERE expense
)
GROUP BY ALL

WITH ratios AS (
    SELECT this.registry_id, this.year, this.quarter, this.modality,
           this.total::DOUBLE / earlier.total::DOUBLE AS ratio
    FROM known_quarters AS this
    JOIN known_quarters AS earlier
      ON earlier.registry_id = this.registry_id AND earlier.year * 4 + earlier.quarter
        = this.year * 4 + this.quarter - 1
    WHERE this.total > 0 AND earlier.total > 0
), quartiles AS (
    SELECT modality, year, quarter,
           list(ratio ORDER BY ratio)[ceil(count(*) / 4)::BIGINT] AS low_quartile,
           list(ratio ORDER BY ratio)[ceil(count(*) * 3 / 4)::BIGINT] AS high_quartile
    FROM ratios GROUP BY ALL
)
SELECT * FROM ratios JOIN quartiles USING (modality, year, quarter)
WHERE ratio < low_quartile - 3 * (high_quartile - low_quartile)
   OR ratio > high_quartile + 3 * (high_quartile - low_quartile)

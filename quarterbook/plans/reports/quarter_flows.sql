WITH totals AS (SELECT registry_id, year, quarter, sum(amount)::DECIMAL(25, 2) AS total
                FROM expenses GROUP BY ALL)
SELECT this.*, if(this.quarter = 1, this.total, this.total - earlier.total)::DECIMAL(25, 2) AS flow
FROM totals AS this
LEFT JOIN totals AS earlier
  ON earlier.registry_id = this.registry_id AND earlier.year = this.year AND earlier.quarter
    = this.quarter - 1

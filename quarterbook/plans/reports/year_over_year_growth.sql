SELECT this.registry_id, this.year, this.quarter, this.legal_name, this.total,
       earlier.total AS previous_total,
       if(earlier.total > 0, (this.total - earlier.total)::DOUBLE / earlier.total::DOUBLE,
          NULL) AS growth
FROM known_quarters AS this
LEFT JOIN known_quarters AS earlier
  ON earlier.registry_id = this.registry_id AND earlier.year = this.year - 1 AND earlier.quarter
    = this.quarter

SELECT legal_name, state, count(*) AS quarters, sum(spent)::DECIMAL(25, 2) AS total,
       avg(spent) AS quarter_mean,
       sum(spent)::DOUBLE / count(DISTINCT year) AS year_mean, stddev_samp(spent) AS quarter_stddev
FROM (SELECT legal_name, state, year, quarter, sum(amount) AS spent FROM known_lines
      WHERE amount IS NOT NULL GROUP BY ALL)
GROUP BY ALL

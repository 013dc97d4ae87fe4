SELECT legal_name, state, sum(coalesce(amount, 0))::DECIMAL(25, 2) AS total
FROM enrich_expenses
GROUP BY ALL

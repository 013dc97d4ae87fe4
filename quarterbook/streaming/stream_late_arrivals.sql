SELECT landed_on, count(*) AS lines, count(*) FILTER (delay > 1) AS late_lines,
       max(delay)::INTEGER AS max_lag
FROM (
    SELECT make_timestamp(epoch_us(landed_at))::DATE AS landed_on,
           date_diff('quarter', make_date(year, quarter * 3, 1), landed_on) AS delay
    FROM ledger_lines
)
GROUP BY landed_on

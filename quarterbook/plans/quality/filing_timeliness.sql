SELECT key AS registry_id, count(*) AS statements,
       count(*) FILTER (date_diff('quarter', ended, first_day) > 1) AS late_statements,
       count(*) FILTER (landings > 1) AS resent_statements,
       avg(date_diff('day', ended, first_day)) AS mean_days,
       max(date_diff('day', ended, first_day))::INTEGER AS max_days
FROM (
    SELECT key, last_day(make_date(year, quarter * 3, 1)) AS ended,
           count(DISTINCT landed_at) AS landings,
           make_timestamp(epoch_us(min(landed_at)))::DATE AS first_day
    FROM typed_lines WHERE key IS NOT NULL GROUP BY key, year, quarter
)
GROUP BY key

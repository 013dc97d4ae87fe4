-- The lines of each key's and quarter's last landing.
SELECT * FROM typed_lines
WHERE key IS NOT NULL
QUALIFY landed_at = max(landed_at) OVER (PARTITION BY key, year, quarter)

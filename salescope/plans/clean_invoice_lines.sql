-- Invoice lines with reloaded repeats removed (DuckDB).
SELECT invoice_line_id, invoice_id, track_id, unit_price, quantity
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY invoice_line_id) AS rn FROM invoice_line)
WHERE rn = 1

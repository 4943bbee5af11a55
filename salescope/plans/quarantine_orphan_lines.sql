-- Lines whose invoice or track is missing, with the reason (DuckDB).
SELECT l.invoice_line_id, l.invoice_id, l.track_id, l.unit_price, l.quantity,
       CASE WHEN i.invoice_id IS NULL AND t.track_id IS NULL THEN 'missing invoice and track'
            WHEN i.invoice_id IS NULL THEN 'missing invoice'
            ELSE 'missing track' END AS reason
FROM invoice_line l
LEFT JOIN invoice i ON i.invoice_id = l.invoice_id
LEFT JOIN track t ON t.track_id = l.track_id
WHERE i.invoice_id IS NULL OR t.track_id IS NULL

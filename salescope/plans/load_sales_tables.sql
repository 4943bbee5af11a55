-- Row count of each loaded store table (DuckDB).
SELECT 'invoice_line' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM invoice_line
UNION ALL SELECT 'invoice', COUNT(*) FROM invoice
UNION ALL SELECT 'store_customer', COUNT(*) FROM store_customer
UNION ALL SELECT 'track', COUNT(*) FROM track
UNION ALL SELECT 'album', COUNT(*) FROM album
UNION ALL SELECT 'artist', COUNT(*) FROM artist
UNION ALL SELECT 'genre', COUNT(*) FROM genre
UNION ALL SELECT 'media_type', COUNT(*) FROM media_type
UNION ALL SELECT 'employee', COUNT(*) FROM employee

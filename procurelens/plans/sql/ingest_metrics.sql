SELECT 'vendor_master' AS table_name, 'rows_loaded' AS metric, CAST(count(*) AS DOUBLE) AS value FROM vendor_master
UNION ALL SELECT 'invoices', 'rows_loaded', CAST(count(*) AS DOUBLE) FROM invoices
UNION ALL SELECT 'gstr2a_lines', 'rows_loaded', CAST(count(*) AS DOUBLE) FROM gstr2a_lines
UNION ALL SELECT 'deliveries', 'rows_loaded', CAST(count(*) AS DOUBLE) FROM deliveries
UNION ALL SELECT 'invoices', 'overdue_count', CAST(coalesce(sum(CASE WHEN is_overdue THEN 1 ELSE 0 END), 0) AS DOUBLE) FROM invoices_clean
UNION ALL SELECT 'deliveries', 'on_time_rate', CAST(sum(CASE WHEN on_time THEN 1 ELSE 0 END) AS DOUBLE) / count(*) FROM deliveries_clean

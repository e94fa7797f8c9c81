SELECT 'vendors' AS table_name, count(*) AS rows_written FROM vendors_clean
UNION ALL SELECT 'invoices', count(*) FROM invoices_clean
UNION ALL SELECT 'gstr2a', count(*) FROM gstr2a_clean
UNION ALL SELECT 'deliveries', count(*) FROM deliveries_clean
UNION ALL SELECT 'scorecard', count(*) FROM scorecard_rows
UNION ALL SELECT 'gst_recon', count(*) FROM gst_recon_rows
UNION ALL SELECT 'itc_summary', count(*) FROM itc
UNION ALL SELECT 'risk_flags', count(*) FROM flag_rows

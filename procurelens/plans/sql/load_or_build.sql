SELECT 'vendors' AS table_name, count(*) AS row_count, true AS rebuilt FROM vendors_clean
UNION ALL SELECT 'invoices', count(*), true FROM invoices_clean
UNION ALL SELECT 'deliveries', count(*), true FROM deliveries_clean
UNION ALL SELECT 'scorecard', count(*), true FROM scorecard_rows
UNION ALL SELECT 'gst_recon', count(*), true FROM gst_recon_rows
UNION ALL SELECT 'itc_summary', count(*), true FROM itc
UNION ALL SELECT 'risk_flags', count(*), true FROM flag_rows

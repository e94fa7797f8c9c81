SELECT recon_status, count(*) AS invoices FROM gst_recon_rows GROUP BY recon_status ORDER BY invoices DESC, recon_status

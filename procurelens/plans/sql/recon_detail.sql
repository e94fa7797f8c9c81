SELECT invoice_id, vendor_name, invoice_date, gst_amount, gst_2a_amount, recon_status, itc_risk_amount
FROM gst_recon_rows
ORDER BY itc_risk_amount DESC NULLS LAST, invoice_date ASC NULLS LAST, invoice_id ASC NULLS LAST

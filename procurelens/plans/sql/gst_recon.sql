SELECT invoice_id, vendor_id, invoice_date, gst_amount, total_amount, status, vendor_name, gstin, gstin_valid, gst_2a_amount, filing_status, supplier_filing_date, recon_status, itc_risk_amount
FROM gst_recon_rows
ORDER BY itc_risk_amount DESC NULLS LAST, invoice_date ASC NULLS LAST, invoice_id ASC NULLS LAST

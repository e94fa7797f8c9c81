SELECT invoice_id, recon_status, itc_risk_amount FROM gst_recon_rows

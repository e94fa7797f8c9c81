SELECT invoice_id, vendor_id, invoice_date, gst_amount, total_amount, status, vendor_name, gstin, gstin_valid FROM recon

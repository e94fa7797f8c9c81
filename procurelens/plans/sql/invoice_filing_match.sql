SELECT invoice_id, gst_amount, gst_2a_amount, filing_status, supplier_filing_date FROM recon

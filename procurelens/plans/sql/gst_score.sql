SELECT vendor_id, gst_score FROM invoice_dims

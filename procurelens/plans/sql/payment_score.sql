SELECT vendor_id, payment_score FROM invoice_dims

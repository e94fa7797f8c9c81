SELECT vendor_id, payment_score, delivery_score, quality_score, gst_score FROM dims

SELECT vendor_id, quality_score FROM delivery_dims

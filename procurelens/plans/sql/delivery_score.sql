SELECT vendor_id, delivery_score FROM delivery_dims

SELECT vendor_id, composite_score FROM composite

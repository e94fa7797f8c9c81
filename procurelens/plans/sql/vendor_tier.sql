SELECT vendor_id, composite_score, tier FROM scorecard_rows

SELECT vendor_id, composite_score, rank FROM scorecard_rows

SELECT rank, vendor_name, payment_score, delivery_score, quality_score, gst_score FROM scorecard_rows WHERE rank <= 10 ORDER BY rank

SELECT rank, vendor_name AS "Vendor", category AS "Category", state AS "State", composite_score AS "Score",
    payment_score AS "Payment", delivery_score AS "Delivery", quality_score AS "Quality", gst_score AS "GST", tier AS "Tier"
FROM scorecard_rows WHERE composite_score >= 0
ORDER BY rank

SELECT
    (SELECT count(*) FROM scorecard_rows) AS vendor_count,
    (SELECT CAST(sum(CAST(composite_score AS DECIMAL(38,1))) AS DOUBLE) / count(composite_score) FROM scorecard_rows) AS avg_composite,
    (SELECT CAST(sum(CASE WHEN recon_status = 'Matched' THEN 1 ELSE 0 END) AS DOUBLE) / NULLIF(count(*), 0) * 100 FROM gst_recon_rows) AS gst_match_pct,
    (SELECT CAST(sum(total_amount) AS DECIMAL(28,2)) FROM invoices_clean) AS total_spend,
    (SELECT CAST(CAST(sum(total_amount) AS DECIMAL(28,2)) AS DOUBLE) / 10000000 FROM invoices_clean) AS total_spend_crore,
    (SELECT CAST(sum(CASE WHEN on_time THEN 1 ELSE 0 END) AS DOUBLE) / NULLIF(count(*), 0) * 100 FROM deliveries_clean) AS on_time_pct

SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, recon_status, count(*) AS invoices,
    CAST(sum(gst_amount) AS DECIMAL(28,2)) AS itc_claimed, CAST(sum(itc_risk_amount) AS DECIMAL(28,2)) AS itc_at_risk
FROM gst_recon_rows
GROUP BY 1, 2

SELECT
    CAST(count(*) FILTER (WHERE recon_status = 'Matched') AS BIGINT) AS matched,
    CAST(count(*) FILTER (WHERE recon_status = 'Amount Mismatch') AS BIGINT) AS amount_mismatch,
    CAST(count(*) FILTER (WHERE recon_status = 'Missing in GSTR-2A') AS BIGINT) AS missing_in_gstr2a,
    CAST(coalesce(sum(itc_risk_amount), 0) AS DECIMAL(28,2)) AS itc_at_risk
FROM gst_recon_rows

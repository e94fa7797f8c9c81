SELECT i.vendor_id, v.vendor_name, v.payment_terms_days,
    count(*) AS paid_invoices,
    CAST(sum(CASE WHEN i.days_to_payment - v.payment_terms_days > 0 THEN 1 ELSE 0 END) AS BIGINT) AS breaches,
    CAST(sum(CASE WHEN i.days_to_payment - v.payment_terms_days > 0 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) * 100.0 AS breach_pct,
    CAST(sum(CASE WHEN i.days_to_payment - v.payment_terms_days > 0 THEN i.days_to_payment - v.payment_terms_days END) AS DOUBLE)
        / NULLIF(sum(CASE WHEN i.days_to_payment - v.payment_terms_days > 0 THEN 1 ELSE 0 END), 0) AS avg_days_over_terms
FROM invoices_clean i
JOIN vendors_clean v ON i.vendor_id = v.vendor_id
WHERE i.days_to_payment IS NOT NULL AND v.payment_terms_days IS NOT NULL
GROUP BY i.vendor_id, v.vendor_name, v.payment_terms_days

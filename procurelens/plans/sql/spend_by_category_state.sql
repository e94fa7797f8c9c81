SELECT v.category, v.state, count(*) AS invoices, count(DISTINCT i.vendor_id) AS vendors,
    CAST(sum(i.total_amount) AS DECIMAL(28,2)) AS spend
FROM invoices_clean i LEFT JOIN vendors_clean v ON i.vendor_id = v.vendor_id
GROUP BY 1, 2

SELECT i.vendor_id, any_value(v.vendor_name) AS vendor_name, count(*) AS open_invoices,
    CAST(coalesce(sum(i.total_amount), 0) AS DECIMAL(28,2)) AS open_amount,
    CAST(coalesce(sum(i.total_amount) FILTER (due_date > current_date), 0) AS DECIMAL(28,2)) AS not_due,
    CAST(coalesce(sum(i.total_amount) FILTER (current_date - due_date BETWEEN 0 AND 30), 0) AS DECIMAL(28,2)) AS overdue_0_30,
    CAST(coalesce(sum(i.total_amount) FILTER (current_date - due_date BETWEEN 31 AND 60), 0) AS DECIMAL(28,2)) AS overdue_31_60,
    CAST(coalesce(sum(i.total_amount) FILTER (current_date - due_date BETWEEN 61 AND 90), 0) AS DECIMAL(28,2)) AS overdue_61_90,
    CAST(coalesce(sum(i.total_amount) FILTER (current_date - due_date > 90), 0) AS DECIMAL(28,2)) AS overdue_over_90,
    CAST(coalesce(sum(i.total_amount) FILTER (due_date IS NULL), 0) AS DECIMAL(28,2)) AS no_due_date
FROM invoices_clean i LEFT JOIN vendors_clean v ON i.vendor_id = v.vendor_id
WHERE i.payment_date IS NULL
GROUP BY i.vendor_id

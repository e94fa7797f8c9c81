SELECT i.invoice_id, i.vendor_id, i.po_number, i.total_amount, i.payment_date IS NOT NULL AS is_paid,
    coalesce(d.n, 0) AS deliveries, d.ordered AS quantity_ordered, d.delivered AS quantity_delivered,
    CASE WHEN i.po_number IS NULL THEN 'No Order'
         WHEN d.delivered IS NULL OR d.delivered <= 0 THEN 'Not Received'
         WHEN d.delivered < d.ordered THEN 'Short' ELSE 'Received' END AS receipt_status
FROM invoices_clean i LEFT JOIN (
    SELECT po_number, count(*) AS n, sum(quantity_ordered) AS ordered, sum(quantity_delivered) AS delivered
    FROM (SELECT DISTINCT source_file, source_line, po_number, quantity_ordered, quantity_delivered FROM deliveries_typed)
    GROUP BY po_number
) d ON i.po_number = d.po_number

SELECT a.invoice_id, a.vendor_id, a.invoice_date, a.total_amount, count(*) AS alike,
    count(*) FILTER (b.invoice_date < a.invoice_date
        OR b.invoice_date = a.invoice_date AND (b.invoice_id IS NULL OR b.invoice_id < a.invoice_id)) AS alike_earlier
FROM invoices_clean a JOIN invoices_clean b
    ON upper(trim(a.vendor_id)) = upper(trim(b.vendor_id)) AND a.total_amount = b.total_amount
    AND abs(a.invoice_date - b.invoice_date) <= 7 AND a.invoice_id IS DISTINCT FROM b.invoice_id
WHERE a.total_amount > 0
GROUP BY a.invoice_id, a.vendor_id, a.invoice_date, a.total_amount

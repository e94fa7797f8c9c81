SELECT i.vendor_id, CAST(date_trunc('month', i.invoice_date) AS DATE) AS month, count(*) AS invoices,
    count(g.filing_date - i.invoice_date) AS timed_invoices, avg(g.filing_date - i.invoice_date) AS mean_delay_days,
    median(g.filing_date - i.invoice_date) AS median_delay_days, CAST(max(g.filing_date - i.invoice_date) AS INTEGER) AS max_delay_days
FROM invoices_clean i LEFT JOIN gstr2a_clean g ON i.invoice_id = g.invoice_number
GROUP BY ALL

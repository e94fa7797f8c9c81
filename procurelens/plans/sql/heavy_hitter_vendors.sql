SELECT vendor_id, count(*) AS est_records
FROM invoices GROUP BY vendor_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM invoices)

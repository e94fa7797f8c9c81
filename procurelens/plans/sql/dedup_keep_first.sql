SELECT * FROM invoices_first

SELECT * FROM invoices_clean

SELECT invoice_id, is_overdue FROM invoices_clean

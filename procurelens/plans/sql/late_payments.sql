SELECT invoice_id, is_late_payment FROM invoices_clean

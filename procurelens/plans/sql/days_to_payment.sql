SELECT invoice_id, days_to_payment FROM invoices_clean

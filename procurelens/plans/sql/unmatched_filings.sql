SELECT g.* FROM gstr2a_clean g
WHERE NOT EXISTS (SELECT 1 FROM invoices_clean i WHERE i.invoice_id = g.invoice_number)

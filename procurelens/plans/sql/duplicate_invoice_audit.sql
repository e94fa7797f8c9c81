SELECT invoice_id, count(*) AS records, count(DISTINCT vendor_id) AS vendors,
    count(DISTINCT {'v': vendor_id, 'a': invoice_date, 'b': due_date, 'c': invoice_amount, 'd': taxable_amount, 'e': gst_rate,
                    'f': gst_amount, 'g': total_amount, 'h': payment_date, 'i': status, 'j': po_number}) > 1 AS differing,
    arg_min(source_file, {'f': source_file, 'l': source_line}) AS first_file,
    arg_min(source_line, {'f': source_file, 'l': source_line}) AS first_line
FROM (SELECT DISTINCT invoice_id, vendor_id, invoice_date, due_date, invoice_amount, taxable_amount, gst_rate, gst_amount,
                      total_amount, payment_date, status, po_number, source_file, source_line FROM invoices) AS recs
WHERE invoice_id IS NOT NULL
GROUP BY invoice_id
HAVING count(*) >= 2

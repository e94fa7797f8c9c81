SELECT file_name, split_part(file_name, '/', 2) AS table_name,
    len(missing) = 0 AS ok, missing
FROM (
    SELECT f.file_name,
        list_filter(
            CASE split_part(f.file_name, '/', 2)
                WHEN 'vendors' THEN ['vendor_id', 'vendor_name', 'category', 'gstin', 'state', 'city', 'onboarded_date', 'payment_terms_days', 'contact_email']
                WHEN 'invoices' THEN ['invoice_id', 'vendor_id', 'invoice_date', 'due_date', 'invoice_amount', 'taxable_amount', 'gst_rate', 'gst_amount', 'total_amount', 'payment_date', 'status', 'po_number']
                WHEN 'gstr2a' THEN ['gstin', 'supplier_gstin', 'invoice_number', 'invoice_date', 'taxable_amount', 'gst_amount', 'total_amount', 'filing_status', 'filing_date']
                WHEN 'deliveries' THEN ['delivery_id', 'vendor_id', 'po_number', 'promised_date', 'actual_date', 'quantity_ordered', 'quantity_delivered', 'quality_score', 'defect_rate_pct']
            END,
            lambda x: NOT list_contains(coalesce(h.names, []::VARCHAR[]), x)) AS missing
    FROM (SELECT DISTINCT file_name FROM landing_lines) AS f
    LEFT JOIN (SELECT file_name, string_split(line, ',') AS names FROM landing_lines WHERE line_no = 1) AS h
        ON f.file_name = h.file_name
) AS checked

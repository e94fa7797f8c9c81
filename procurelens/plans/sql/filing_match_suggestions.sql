SELECT * FROM (
    SELECT r.invoice_id, g.invoice_number, r.vendor_id,
        CASE WHEN nullif(upper(regexp_replace(r.invoice_id, '[^A-Za-z0-9]', '', 'g')), '')
                = upper(regexp_replace(g.invoice_number, '[^A-Za-z0-9]', '', 'g')) THEN 'Number'
             WHEN r.gstin = upper(trim(g.supplier_gstin)) AND r.invoice_date = g.invoice_date
                AND r.gst_amount = g.gst_amount AND r.gst_amount <> 0 THEN 'Details' END AS match_on,
        r.gst_amount, g.gst_amount AS gst_2a_amount
    FROM gst_recon_rows r, (
        SELECT * FROM gstr2a_clean g WHERE NOT EXISTS (SELECT 1 FROM invoices_clean i WHERE i.invoice_id = g.invoice_number)) g
    WHERE r.recon_status = 'Missing in GSTR-2A'
) WHERE match_on IS NOT NULL

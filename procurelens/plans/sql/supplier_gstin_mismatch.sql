SELECT invoice_id, vendor_id, gstin AS vendor_gstin, _supplier_gstin AS filed_gstin, recon_status
FROM gst_recon_rows
WHERE _filing_number IS NOT NULL AND gstin IS NOT NULL AND _supplier_gstin IS NOT NULL
  AND upper(regexp_replace(gstin, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) <> upper(regexp_replace(_supplier_gstin, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'))

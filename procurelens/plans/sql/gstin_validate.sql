SELECT DISTINCT source_file, source_line, vendor_id, upper(regexp_replace(gstin, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS gstin,
    coalesce(regexp_full_match(upper(regexp_replace(gstin, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')), '[0-9]{2}[A-Z]{5}[0-9]{4}[A-Z][0-9]Z[A-Z0-9]'), false) AS gstin_valid
FROM vendor_master

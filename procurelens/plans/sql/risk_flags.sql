SELECT vendor_id, vendor_name, flag, severity, detail FROM flag_rows
ORDER BY _sev, _rule, vendor_id ASC NULLS LAST

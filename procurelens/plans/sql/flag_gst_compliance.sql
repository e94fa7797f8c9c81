SELECT vendor_id, vendor_name, flag, severity, detail FROM flag_rows WHERE _rule = 5

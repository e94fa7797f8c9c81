SELECT vendor_id, vendor_name, gstin FROM vendors_clean WHERE NOT gstin_valid

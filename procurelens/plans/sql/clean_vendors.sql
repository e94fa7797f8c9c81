SELECT * FROM vendors_clean

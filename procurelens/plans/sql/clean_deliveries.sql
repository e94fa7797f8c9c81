SELECT * FROM deliveries_clean

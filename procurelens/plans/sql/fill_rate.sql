SELECT DISTINCT source_file, source_line, delivery_id, fill_rate_pct FROM deliveries_clean_src

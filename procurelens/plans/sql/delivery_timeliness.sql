SELECT DISTINCT source_file, source_line, delivery_id, delivery_delay_days, on_time FROM deliveries_clean_src

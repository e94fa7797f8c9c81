SELECT * FROM gstr2a_clean

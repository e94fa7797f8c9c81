SELECT * FROM itc
ORDER BY itc_at_risk DESC NULLS LAST, vendor_id ASC NULLS LAST

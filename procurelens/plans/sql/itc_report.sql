SELECT vendor_name, total_invoices, matched_count,
    format('{:.1f}', match_rate) || '%' AS match_rate,
    '₹' || format('{:,.0f}', CAST(itc_claimed AS DOUBLE)) AS itc_claimed,
    '₹' || format('{:,.0f}', CAST(itc_at_risk AS DOUBLE)) AS itc_at_risk
FROM itc
ORDER BY itc_at_risk DESC NULLS LAST, vendor_id ASC NULLS LAST

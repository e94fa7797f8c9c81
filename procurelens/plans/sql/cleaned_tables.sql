-- Shared DuckDB CTEs: the cleaned tables and the tables derived from them.
-- Views vendor_master, invoices, gstr2a_lines and deliveries hold the raw records.
-- White space trimmed before typing is Unicode white space: [\t\n\x0B\f\r\x{85}\p{Z}].
vendors_first AS (
    SELECT * FROM vendor_master
    QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY source_file, source_line) = 1
),
vendors_trimmed AS (
    SELECT *,
        upper(regexp_replace(gstin, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS gstin_norm,
        regexp_replace(onboarded_date, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS onboarded_t,
        regexp_replace(payment_terms_days, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS terms_t
    FROM vendors_first
),
vendors_clean AS (
    SELECT
        vendor_id, vendor_name, category, gstin_norm AS gstin, state, city,
        CASE WHEN regexp_full_match(onboarded_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(onboarded_t, '%Y-%m-%d') AS DATE) END AS onboarded_date,
        CASE WHEN regexp_full_match(terms_t, '[+-]?[0-9]+') THEN TRY_CAST(terms_t AS INTEGER) END AS payment_terms_days,
        contact_email,
        coalesce(regexp_full_match(gstin_norm, '[0-9]{2}[A-Z]{5}[0-9]{4}[A-Z][0-9]Z[A-Z0-9]'), false) AS gstin_valid
    FROM vendors_trimmed
),
invoices_first AS (
    SELECT * FROM invoices
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY source_file, source_line) = 1
),
invoices_trimmed AS (
    SELECT invoice_id, vendor_id, status, po_number, source_file, source_line,
        regexp_replace(invoice_date, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS invoice_date_t,
        regexp_replace(due_date, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS due_date_t,
        regexp_replace(payment_date, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS payment_date_t,
        regexp_replace(invoice_amount, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS invoice_amount_t,
        regexp_replace(taxable_amount, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS taxable_amount_t,
        regexp_replace(gst_rate, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS gst_rate_t,
        regexp_replace(gst_amount, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS gst_amount_t,
        regexp_replace(total_amount, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS total_amount_t
    FROM invoices_first
),
invoices_typed AS (
    SELECT invoice_id, vendor_id,
        CASE WHEN regexp_full_match(invoice_date_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(invoice_date_t, '%Y-%m-%d') AS DATE) END AS invoice_date,
        CASE WHEN regexp_full_match(due_date_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(due_date_t, '%Y-%m-%d') AS DATE) END AS due_date,
        CASE WHEN regexp_full_match(invoice_amount_t, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)') THEN TRY_CAST(invoice_amount_t AS DECIMAL(18,2)) END AS invoice_amount,
        CASE WHEN regexp_full_match(taxable_amount_t, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)') THEN TRY_CAST(taxable_amount_t AS DECIMAL(18,2)) END AS taxable_amount,
        CASE WHEN regexp_full_match(gst_rate_t, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)') THEN TRY_CAST(gst_rate_t AS DOUBLE) END AS gst_rate,
        CASE WHEN regexp_full_match(gst_amount_t, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)') THEN TRY_CAST(gst_amount_t AS DECIMAL(18,2)) END AS gst_amount,
        CASE WHEN regexp_full_match(total_amount_t, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)') THEN TRY_CAST(total_amount_t AS DECIMAL(18,2)) END AS total_amount,
        CASE WHEN regexp_full_match(payment_date_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(payment_date_t, '%Y-%m-%d') AS DATE) END AS payment_date,
        status, po_number
    FROM invoices_trimmed
),
invoices_clean AS (
    SELECT *,
        CAST(date_diff('day', invoice_date, payment_date) AS INTEGER) AS days_to_payment,
        coalesce(payment_date IS NULL AND due_date <= current_date, false) AS is_overdue,
        coalesce(date_diff('day', invoice_date, payment_date) > 30, false) AS is_late_payment
    FROM invoices_typed
),
gstr2a_first AS (
    SELECT * FROM gstr2a_lines
    QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY source_file, source_line) = 1
),
gstr2a_trimmed AS (
    SELECT gstin, supplier_gstin, invoice_number, filing_status,
        regexp_replace(invoice_date, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS invoice_date_t,
        regexp_replace(filing_date, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS filing_date_t,
        regexp_replace(taxable_amount, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS taxable_amount_t,
        regexp_replace(gst_amount, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS gst_amount_t,
        regexp_replace(total_amount, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS total_amount_t
    FROM gstr2a_first
),
gstr2a_clean AS (
    SELECT gstin, supplier_gstin, invoice_number,
        CASE WHEN regexp_full_match(invoice_date_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(invoice_date_t, '%Y-%m-%d') AS DATE) END AS invoice_date,
        CASE WHEN regexp_full_match(taxable_amount_t, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)') THEN TRY_CAST(taxable_amount_t AS DECIMAL(18,2)) END AS taxable_amount,
        CASE WHEN regexp_full_match(gst_amount_t, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)') THEN TRY_CAST(gst_amount_t AS DECIMAL(18,2)) END AS gst_amount,
        CASE WHEN regexp_full_match(total_amount_t, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)') THEN TRY_CAST(total_amount_t AS DECIMAL(18,2)) END AS total_amount,
        filing_status,
        CASE WHEN regexp_full_match(filing_date_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(filing_date_t, '%Y-%m-%d') AS DATE) END AS filing_date
    FROM gstr2a_trimmed
),
deliveries_trimmed AS (
    SELECT delivery_id, vendor_id, po_number, source_file, source_line,
        regexp_replace(promised_date, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS promised_date_t,
        regexp_replace(actual_date, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS actual_date_t,
        regexp_replace(quantity_ordered, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS ordered_t,
        regexp_replace(quantity_delivered, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS delivered_t,
        regexp_replace(quality_score, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS quality_t,
        regexp_replace(defect_rate_pct, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS defect_t
    FROM deliveries
),
deliveries_typed AS (
    SELECT delivery_id, vendor_id, po_number, source_file, source_line,
        CASE WHEN regexp_full_match(promised_date_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(promised_date_t, '%Y-%m-%d') AS DATE) END AS promised_date,
        CASE WHEN regexp_full_match(actual_date_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(actual_date_t, '%Y-%m-%d') AS DATE) END AS actual_date,
        CASE WHEN regexp_full_match(ordered_t, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)') THEN TRY_CAST(ordered_t AS DOUBLE) END AS quantity_ordered,
        CASE WHEN regexp_full_match(delivered_t, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)') THEN TRY_CAST(delivered_t AS DOUBLE) END AS quantity_delivered,
        CASE WHEN regexp_full_match(quality_t, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)') THEN TRY_CAST(quality_t AS DOUBLE) END AS quality_score,
        CASE WHEN regexp_full_match(defect_t, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)') THEN TRY_CAST(defect_t AS DOUBLE) END AS defect_rate_pct
    FROM deliveries_trimmed
),
deliveries_clean_src AS (
    SELECT *,
        CAST(date_diff('day', promised_date, actual_date) AS INTEGER) AS delivery_delay_days,
        coalesce(date_diff('day', promised_date, actual_date) <= 0, false) AS on_time,
        round_even((quantity_delivered / NULLIF(quantity_ordered, 0) * 100) * 100, 0) / 100 AS fill_rate_pct
    FROM deliveries_typed
),
deliveries_clean AS (
    SELECT delivery_id, vendor_id, po_number, promised_date, actual_date, quantity_ordered, quantity_delivered,
        quality_score, defect_rate_pct, delivery_delay_days, on_time, fill_rate_pct
    FROM deliveries_clean_src
),
recon AS (
    SELECT i.invoice_id, i.vendor_id, i.invoice_date, i.gst_amount, i.total_amount, i.status,
        v.vendor_name, v.gstin, v.gstin_valid,
        g.gst_amount AS gst_2a_amount, g.filing_status, g.filing_date AS supplier_filing_date,
        g.supplier_gstin AS _supplier_gstin, g.invoice_number AS _filing_number,
        CASE
            WHEN v.gstin_valid = false THEN 'GSTIN Invalid'
            WHEN g.gst_amount IS NULL THEN 'Missing in GSTR-2A'
            WHEN abs(i.gst_amount - g.gst_amount) > 5000
              OR (i.gst_amount > 0 AND abs(i.gst_amount - g.gst_amount) * 20 > i.gst_amount)
                THEN 'Amount Mismatch'
            ELSE 'Matched'
        END AS recon_status
    FROM invoices_clean i
    LEFT JOIN vendors_clean v ON i.vendor_id = v.vendor_id
    LEFT JOIN gstr2a_clean g ON i.invoice_id = g.invoice_number
),
gst_recon_rows AS (
    SELECT invoice_id, vendor_id, invoice_date, gst_amount, total_amount, status, vendor_name, gstin, gstin_valid,
        gst_2a_amount, filing_status, supplier_filing_date, recon_status,
        CAST(CASE WHEN recon_status = 'Matched' THEN 0 ELSE gst_amount END AS DECIMAL(18,2)) AS itc_risk_amount,
        _supplier_gstin, _filing_number
    FROM recon
),
itc AS (
    SELECT vendor_id, vendor_name,
        count(*) AS total_invoices,
        CAST(sum(gst_amount) AS DECIMAL(28,2)) AS itc_claimed,
        CAST(sum(itc_risk_amount) AS DECIMAL(28,2)) AS itc_at_risk,
        CAST(sum(CASE WHEN recon_status = 'Matched' THEN 1 ELSE 0 END) AS BIGINT) AS matched_count,
        round(CAST(sum(CASE WHEN recon_status = 'Matched' THEN 1 ELSE 0 END) AS DOUBLE) / count(*) * 100 * 10) / 10 AS match_rate
    FROM gst_recon_rows
    GROUP BY vendor_id, vendor_name
),
invoices_matched AS (
    SELECT i.*,
        coalesce(i.gst_amount <> 0
            AND CAST(abs(i.gst_amount - g.gst_amount) AS DOUBLE) / CAST(NULLIF(i.gst_amount, 0) AS DOUBLE) <= 0.01, false) AS gst_matched
    FROM invoices_clean i LEFT JOIN gstr2a_clean g ON i.invoice_id = g.invoice_number
),
invoice_dims AS (
    SELECT vendor_id,
        greatest(0.0, least(100.0,
            100.0
            - coalesce(CAST(sum(CASE WHEN status = 'Paid' AND is_late_payment THEN 1 ELSE 0 END) AS DOUBLE)
                       / NULLIF(sum(CASE WHEN status = 'Paid' THEN 1 ELSE 0 END), 0), 0.0) * 60.0
            - CAST(sum(CASE WHEN is_overdue THEN 1 ELSE 0 END) AS DOUBLE) / count(*) * 40.0)) AS payment_score,
        CAST(sum(CASE WHEN gst_matched THEN 1 ELSE 0 END) AS DOUBLE) / count(*) * 100.0 AS gst_score
    FROM invoices_matched
    WHERE vendor_id IS NOT NULL
    GROUP BY vendor_id
),
delivery_dims AS (
    SELECT vendor_id,
        greatest(0.0, least(100.0,
            CAST(sum(CASE WHEN on_time THEN 1 ELSE 0 END) AS DOUBLE) / count(*) * 60.0
            + (coalesce(CAST(sum(CAST(fill_rate_pct AS DECIMAL(38,12))) AS DOUBLE) / count(fill_rate_pct), 100.0) / 100.0) * 40.0)) AS delivery_score,
        greatest(0.0, least(100.0,
            (coalesce(CAST(sum(CAST(quality_score AS DECIMAL(38,12))) AS DOUBLE) / count(quality_score), 3.0) / 5.0) * 70.0
            + (1.0 - coalesce(CAST(sum(CAST(defect_rate_pct AS DECIMAL(38,12))) AS DOUBLE) / count(defect_rate_pct), 0.0) / 10.0) * 30.0)) AS quality_score
    FROM deliveries_clean
    WHERE vendor_id IS NOT NULL
    GROUP BY vendor_id
),
dims AS (
    SELECT v.vendor_id, v.vendor_name, v.category, v.state,
        round_even(coalesce(p.payment_score, 50.0) * 10, 0) / 10 AS payment_score,
        round_even(coalesce(d.delivery_score, 50.0) * 10, 0) / 10 AS delivery_score,
        round_even(coalesce(d.quality_score, 50.0) * 10, 0) / 10 AS quality_score,
        round_even(coalesce(p.gst_score, 50.0) * 10, 0) / 10 AS gst_score
    FROM vendors_clean v
    LEFT JOIN invoice_dims p ON v.vendor_id = p.vendor_id
    LEFT JOIN delivery_dims d ON v.vendor_id = d.vendor_id
),
composite AS (
    SELECT *,
        round_even((payment_score * CAST(0.25 AS DOUBLE) + delivery_score * CAST(0.30 AS DOUBLE)
            + quality_score * CAST(0.25 AS DOUBLE) + gst_score * CAST(0.20 AS DOUBLE)) * 10, 0) / 10 AS composite_score
    FROM dims
),
scorecard_rows AS (
    SELECT
        CAST(row_number() OVER (ORDER BY composite_score DESC, vendor_id ASC NULLS LAST) AS BIGINT) AS rank,
        vendor_id, vendor_name, category, state, payment_score, delivery_score, quality_score, gst_score, composite_score,
        CASE WHEN composite_score >= 90 THEN 'Excellent' WHEN composite_score >= 75 THEN 'Good'
             WHEN composite_score >= 60 THEN 'Average' ELSE 'Poor' END AS tier
    FROM composite
),
vendor_spend AS (
    SELECT vendor_id, coalesce(sum(total_amount), 0) AS spend
    FROM invoices_clean WHERE vendor_id IS NOT NULL GROUP BY vendor_id
),
top_spend AS (
    SELECT * FROM vendor_spend ORDER BY spend DESC, vendor_id ASC LIMIT 2
),
concentration AS (
    SELECT string_agg(vendor_id, ', ' ORDER BY spend DESC, vendor_id ASC) AS ids,
        sum(spend) AS top_total,
        (SELECT sum(spend) FROM vendor_spend) AS grand_total
    FROM top_spend
),
flag_rows AS (
    SELECT vendor_id, vendor_name, 'Low composite score' AS flag, 'High' AS severity,
        'Score: ' || CAST(composite_score AS VARCHAR) AS detail, 1 AS _sev, 1 AS _rule
    FROM scorecard_rows WHERE composite_score < 60
    UNION ALL
    SELECT vendor_id, vendor_name, 'Invalid GSTIN', 'High',
        'GSTIN ' || coalesce(gstin, '') || ' failed format check', 1, 2
    FROM vendors_clean WHERE NOT gstin_valid
    UNION ALL
    SELECT vendor_id, vendor_name, 'ITC at risk', 'High',
        '₹' || format('{:,.0f}', CAST(itc_at_risk AS DOUBLE)) || ' ITC at risk', 1, 3
    FROM itc WHERE itc_at_risk > 10000
    UNION ALL
    SELECT vendor_id, vendor_name, 'Poor delivery performance', 'Medium',
        'Delivery score: ' || CAST(delivery_score AS VARCHAR), 2, 4
    FROM scorecard_rows WHERE delivery_score < 65
    UNION ALL
    SELECT vendor_id, vendor_name, 'Low GST compliance', 'Medium',
        'GST score: ' || CAST(gst_score AS VARCHAR), 2, 5
    FROM scorecard_rows WHERE gst_score < 70
    UNION ALL
    SELECT ids, 'Multiple', 'Spend concentration risk', 'Medium',
        'Top 2 vendors = ' || format('{:.1f}', CAST(top_total AS DOUBLE) / CAST(grand_total AS DOUBLE) * 100) || '% of total spend', 2, 6
    FROM concentration
    WHERE grand_total <> 0 AND CAST(top_total AS DOUBLE) / CAST(grand_total AS DOUBLE) * 100 > 35
)

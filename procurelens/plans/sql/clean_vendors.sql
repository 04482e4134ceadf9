-- uses: typed_rows
SELECT line_no, vendor_id, vendor_name, category, tidy_gstin AS gstin, state, city, onboarded_date,
    CASE WHEN payment_terms_days % 1 = 0 THEN try_cast(payment_terms_days AS INTEGER) END AS payment_terms_days,
    contact_email,
    coalesce(regexp_full_match(tidy_gstin, '[0-9]{2}[A-Z]{5}[0-9]{4}[A-Z][0-9]Z[A-Z0-9]'), false) AS gstin_valid
FROM typed_rows
WHERE feed = 'vendors'
QUALIFY line_no = min(line_no) OVER (PARTITION BY vendor_id)

-- uses: typed_rows
SELECT vendor_id, (row_number() OVER timeline)::INTEGER AS version_no, effective_date AS valid_from,
    lead(effective_date) OVER timeline AS valid_to, vendor_name, category, tidy_gstin AS gstin,
    coalesce(regexp_full_match(tidy_gstin, '[0-9]{2}[A-Z]{5}[0-9]{4}[A-Z][0-9]Z[A-Z0-9]'), false) AS gstin_valid,
    state, terms AS payment_terms_days
FROM (
    SELECT *, to_json([vendor_name, category, tidy_gstin, state, terms::VARCHAR])::VARCHAR AS tracked
    FROM (
        SELECT *, CASE WHEN payment_terms_days % 1 = 0 THEN try_cast(payment_terms_days AS INTEGER) END AS terms
        FROM typed_rows
        WHERE feed IN ('vendors', 'vendor_updates') AND vendor_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY vendor_id, effective_date ORDER BY change_no DESC, line_no) = 1
    )
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY vendor_id ORDER BY effective_date NULLS FIRST)
)
WINDOW timeline AS (PARTITION BY vendor_id ORDER BY effective_date NULLS FIRST)

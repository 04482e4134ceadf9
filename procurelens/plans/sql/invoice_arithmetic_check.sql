-- uses: booked_invoices
SELECT invoice_id, vendor_id, check_name, booked::DOUBLE AS booked_amount, expected::DOUBLE AS expected_amount,
    (booked - expected)::DOUBLE AS difference
FROM (
    SELECT *, 'gst' AS check_name, gst_amount AS booked,
        round(taxable_amount * gst_rate::DECIMAL(21, 6) * 0.01, 2) AS expected
    FROM booked_invoices
    UNION ALL
    SELECT *, 'total', total_amount, taxable_amount + gst_amount FROM booked_invoices
)
WHERE abs(booked - expected) > 1

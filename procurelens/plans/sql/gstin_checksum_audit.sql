-- uses: clean_vendors, booked_invoices
SELECT vendor_id, gstin, expected_check, count(i.line_no) AS invoice_count,
    coalesce(sum(gst_amount), 0)::DOUBLE AS itc_claimed
FROM (
    SELECT vendor_id, gstin, alphabet[(36 - sum(product // 36 + product % 36)::INTEGER % 36) % 36 + 1] AS expected_check
    FROM (
        SELECT *, (strpos(alphabet, gstin[place]) - 1) * if(place % 2 = 0, 2, 1) AS product
        FROM (
            SELECT *, '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS alphabet, unnest(range(1, 15)) AS place
            FROM clean_vendors
            WHERE gstin_valid
        )
    )
    GROUP BY vendor_id, gstin, alphabet
)
LEFT JOIN booked_invoices i USING (vendor_id)
WHERE gstin[15] <> expected_check
GROUP BY ALL

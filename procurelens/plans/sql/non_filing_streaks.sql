-- uses: reconciled
SELECT vendor_id, min(month) AS first_month, max(month) AS last_month, count(*) AS lapsed_months,
    sum(invoices)::BIGINT AS invoice_count, coalesce(sum(gst), 0)::DOUBLE AS unfiled_gst,
    max(month) = max(latest) AS is_ongoing
FROM (
    SELECT *, max(month) OVER (PARTITION BY vendor_id) AS latest,
        row_number() OVER (PARTITION BY vendor_id ORDER BY month)
            - row_number() OVER (PARTITION BY vendor_id, is_lapsed ORDER BY month) AS island
    FROM (
        SELECT vendor_id, date_trunc('month', invoice_date)::DATE AS month, count(*) AS invoices,
            sum(gst_amount) AS gst, count(gst_2a_amount) = 0 AS is_lapsed
        FROM reconciled
        WHERE vendor_id IS NOT NULL AND invoice_date IS NOT NULL
        GROUP BY ALL
    )
)
WHERE is_lapsed
GROUP BY vendor_id, island
HAVING count(*) >= 2

-- uses: filed_invoices
SELECT tidy_supplier AS supplier_gstin, count(*) AS filing_count, count(*) FILTER (is_late) AS late_count,
    coalesce(sum(gst_amount) FILTER (is_late), 0)::DOUBLE AS late_gst,
    median(lag_days)::DOUBLE AS median_lag_days, max(lag_days)::INTEGER AS max_lag_days
FROM (
    SELECT *, filing_date - invoice_date AS lag_days,
        filing_date > date_trunc('month', invoice_date) + INTERVAL 1 MONTH + INTERVAL 10 DAY AS is_late
    FROM filed_invoices
)
WHERE tidy_supplier IS NOT NULL AND lag_days IS NOT NULL
GROUP BY tidy_supplier

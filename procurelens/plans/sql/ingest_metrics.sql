-- uses: clean_invoices, clean_deliveries
SELECT
    (SELECT count(*) FROM clean_invoices) AS invoice_count,
    (SELECT count(*) FROM clean_invoices WHERE is_overdue) AS overdue_count,
    count(*) AS delivery_count,
    avg(on_time::INTEGER) AS on_time_rate
FROM clean_deliveries

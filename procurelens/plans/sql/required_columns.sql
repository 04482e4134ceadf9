SELECT feed, column_name
FROM (
    SELECT 'vendors' AS feed, column_name FROM (DESCRIBE raw_vendors)
    UNION ALL SELECT 'invoices', column_name FROM (DESCRIBE raw_invoices)
    UNION ALL SELECT 'gstr2a', column_name FROM (DESCRIBE raw_gstr2a)
    UNION ALL SELECT 'deliveries', column_name FROM (DESCRIBE raw_deliveries)
)
WHERE column_name <> 'line_no'

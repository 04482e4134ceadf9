SELECT 'vendors' AS feed, * FROM raw_vendors
UNION ALL BY NAME SELECT 'invoices' AS feed, * FROM raw_invoices
UNION ALL BY NAME SELECT 'gstr2a' AS feed, * FROM raw_gstr2a
UNION ALL BY NAME SELECT 'deliveries' AS feed, * FROM raw_deliveries
UNION ALL BY NAME SELECT 'vendor_updates' AS feed, * FROM vendor_updates
UNION ALL BY NAME SELECT 'invoice_updates' AS feed, * FROM invoice_updates
UNION ALL BY NAME SELECT 'gstr2a_updates' AS feed, * FROM gstr2a_updates

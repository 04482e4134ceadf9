SELECT 'vendors' AS feed, column_name, raw_value
FROM raw_vendors UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
UNION ALL
SELECT 'invoices', column_name, raw_value
FROM raw_invoices UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
UNION ALL
SELECT 'gstr2a', column_name, raw_value
FROM raw_gstr2a UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
UNION ALL
SELECT 'deliveries', column_name, raw_value
FROM raw_deliveries UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))

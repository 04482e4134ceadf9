SELECT * FROM raw_invoices

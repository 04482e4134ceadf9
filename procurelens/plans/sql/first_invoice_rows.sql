-- uses: booked_invoices
SELECT raw_invoices.* REPLACE (booked_invoices.invoice_id AS invoice_id)
FROM raw_invoices JOIN booked_invoices USING (line_no)

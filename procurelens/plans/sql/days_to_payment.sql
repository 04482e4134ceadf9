-- uses: clean_invoices
SELECT invoice_id, invoice_date, payment_date, days_to_payment FROM clean_invoices

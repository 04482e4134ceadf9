-- uses: clean_invoices
SELECT invoice_id, days_to_payment, is_late_payment FROM clean_invoices

-- uses: clean_invoices
SELECT invoice_id, due_date, payment_date, is_overdue FROM clean_invoices

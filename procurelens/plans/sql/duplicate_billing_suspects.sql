-- uses: booked_invoices
SELECT invoice_id, lag(invoice_id) OVER alike AS earlier_invoice_id, vendor_id, po_number,
    total_amount::DOUBLE AS total_amount, (invoice_date - lag(invoice_date) OVER alike)::INTEGER AS days_apart,
    payment_date IS NOT NULL AND lag(payment_date) OVER alike IS NOT NULL AS both_paid
FROM booked_invoices
WHERE COLUMNS(['invoice_id', 'vendor_id', 'po_number', 'invoice_date']) IS NOT NULL AND total_amount > 0
WINDOW alike AS (PARTITION BY vendor_id, po_number, total_amount ORDER BY invoice_date, line_no)
QUALIFY days_apart <= 30

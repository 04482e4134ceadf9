-- uses: typed_rows
SELECT line_no, invoice_id, vendor_id, invoice_date, due_date, invoice_amount, taxable_amount, gst_rate, gst_amount,
    total_amount, payment_date, status, po_number,
    (payment_date - invoice_date)::INTEGER AS days_to_payment,
    coalesce(payment_date IS NULL AND due_date <= DATE '2025-03-31', false) AS is_overdue,
    coalesce(payment_date - invoice_date > 30, false) AS is_late_payment
FROM typed_rows
WHERE feed = 'invoices'
QUALIFY line_no = min(line_no) OVER (PARTITION BY invoice_id)

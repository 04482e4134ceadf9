-- uses: typed_rows
SELECT invoice_id, vendor_id, invoice_date, due_date, invoice_amount, taxable_amount, gst_rate, gst_amount,
    total_amount, payment_date, status, po_number,
    (payment_date - invoice_date)::INTEGER AS days_to_payment,
    coalesce(payment_date IS NULL AND due_date <= DATE '2025-04-30', false) AS is_overdue,
    coalesce(payment_date - invoice_date > 30, false) AS is_late_payment,
    change_no
FROM typed_rows
WHERE feed = 'invoices' OR (feed = 'invoice_updates' AND invoice_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY changed_at DESC NULLS LAST, change_no DESC, line_no) = 1
    AND is_deleted IS NOT true

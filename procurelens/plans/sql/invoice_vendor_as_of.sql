-- uses: booked_invoices, vendor_history
SELECT invoice_id, i.vendor_id, invoice_date, version_no, gstin, gstin_valid, payment_terms_days,
    coalesce(days_to_payment > coalesce(payment_terms_days, 30), false) AS is_late_by_terms
FROM booked_invoices i
LEFT JOIN vendor_history h ON h.vendor_id = i.vendor_id
    AND invoice_date >= coalesce(valid_from, DATE '-infinity') AND invoice_date < coalesce(valid_to, DATE 'infinity')

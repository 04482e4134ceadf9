-- uses: booked_invoices
SELECT * REPLACE (
    invoice_amount::DOUBLE AS invoice_amount, taxable_amount::DOUBLE AS taxable_amount,
    gst_amount::DOUBLE AS gst_amount, total_amount::DOUBLE AS total_amount)
FROM booked_invoices

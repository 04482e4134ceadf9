-- uses: filed_invoices
SELECT * EXCLUDE tidy_supplier REPLACE (
    taxable_amount::DOUBLE AS taxable_amount, gst_amount::DOUBLE AS gst_amount, total_amount::DOUBLE AS total_amount)
FROM filed_invoices

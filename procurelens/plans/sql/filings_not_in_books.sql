-- uses: filed_invoices, booked_invoices, clean_vendors
SELECT tidy_supplier AS supplier_gstin,
    (SELECT min(vendor_id) FROM clean_vendors v WHERE v.gstin = tidy_supplier) AS vendor_id,
    count(*) AS filing_count, coalesce(sum(gst_amount), 0)::DOUBLE AS unclaimed_gst,
    min(invoice_date) AS oldest_invoice_date
FROM filed_invoices ANTI JOIN booked_invoices ON invoice_id = invoice_number
GROUP BY tidy_supplier

-- uses: reconciled, filed_invoices
WITH open_items AS (
    SELECT *, array_to_string(list_transform(
        regexp_extract_all(number, '[A-Za-z]+|[0-9]+'), lambda run: coalesce(nullif(upper(ltrim(run, '0')), ''), '0')
    ), '') AS canonical_number
    FROM (
        SELECT true AS is_invoice, invoice_id AS number, gstin, vendor_id, gst_amount::DOUBLE AS gst
        FROM reconciled ANTI JOIN filed_invoices ON invoice_id = invoice_number
        UNION ALL
        SELECT false, invoice_number, tidy_supplier, NULL, gst_amount::DOUBLE
        FROM filed_invoices ANTI JOIN reconciled ON invoice_id = invoice_number
    )
)
SELECT b.number AS invoice_id, f.number AS invoice_number, b.vendor_id, canonical_number, b.gst AS booked_gst,
    f.gst AS filed_gst
FROM open_items b JOIN open_items f USING (gstin, canonical_number)
WHERE b.is_invoice AND NOT f.is_invoice AND canonical_number <> ''

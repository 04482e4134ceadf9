-- uses: reconciled, typed_rows
SELECT b.line_no AS book_line_no, f.line_no AS filing_line_no,
    coalesce(b.gstin, f.tidy_supplier) AS supplier_gstin, coalesce(b.invoice_id, f.invoice_number) AS invoice_number,
    b.gst_amount::DOUBLE AS booked_gst, f.gst_amount::DOUBLE AS filed_gst,
    CASE WHEN f.line_no IS NULL THEN 'Books only'
         WHEN b.line_no IS NULL THEN 'GSTR-2A only'
         WHEN b.gst_amount IS NULL OR f.gst_amount IS NULL THEN 'Amount Unknown'
         WHEN abs(b.gst_amount - f.gst_amount) > 5000 THEN 'Amount Mismatch'
         WHEN b.gst_amount > 0 AND abs(b.gst_amount - f.gst_amount) * 20 > b.gst_amount THEN 'Amount Mismatch'
         ELSE 'Matched' END AS match_status
FROM reconciled b
FULL JOIN (
    SELECT * FROM typed_rows
    WHERE feed = 'gstr2a'
    QUALIFY line_no = min(line_no) OVER (PARTITION BY tidy_supplier, invoice_number)
) f ON f.tidy_supplier = b.gstin AND f.invoice_number = b.invoice_id

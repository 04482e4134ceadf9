-- uses: typed_rows
SELECT gstin, supplier_gstin, invoice_number, invoice_date, taxable_amount, gst_amount, total_amount, filing_status,
    filing_date, change_no
FROM typed_rows
WHERE feed = 'gstr2a' OR (feed = 'gstr2a_updates' AND invoice_number IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY changed_at DESC NULLS LAST, change_no DESC, line_no) = 1
    AND is_deleted IS NOT true

-- uses: typed_rows
SELECT line_no, gstin, supplier_gstin, invoice_number, invoice_date, taxable_amount, gst_amount, total_amount,
    filing_status, filing_date, tidy_supplier
FROM typed_rows
WHERE feed = 'gstr2a'
QUALIFY line_no = min(line_no) OVER (PARTITION BY invoice_number)

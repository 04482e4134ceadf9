-- uses: reconciled, filed_invoices, typed_rows
SELECT r.invoice_id, r.vendor_id, r.gst_amount::DOUBLE AS gst_amount, r.gst_2a_amount::DOUBLE AS first_filed_gst,
    newest.gst_amount::DOUBLE AS last_filed_gst, r.recon_status AS first_status,
    CASE WHEN newest.gst_amount IS NULL THEN 'Missing in GSTR-2A'
         WHEN abs(r.gst_amount - newest.gst_amount) > 5000 THEN 'Amount Mismatch'
         WHEN r.gst_amount > 0 AND abs(r.gst_amount - newest.gst_amount) * 20 > r.gst_amount THEN 'Amount Mismatch'
         ELSE 'Matched' END AS last_status,
    (if(last_status = 'Matched', 0, r.gst_amount) - r.itc_risk_amount)::DOUBLE AS risk_change
FROM reconciled r
JOIN filed_invoices kept ON kept.invoice_number = r.invoice_id
JOIN (
    SELECT * FROM typed_rows
    WHERE feed = 'gstr2a'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY tidy_supplier, invoice_number)
) newest ON newest.invoice_number = r.invoice_id AND newest.tidy_supplier IS NOT DISTINCT FROM kept.tidy_supplier
WHERE r.recon_status NOT IN ('GSTIN Invalid', last_status)

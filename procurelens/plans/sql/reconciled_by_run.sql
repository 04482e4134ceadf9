-- uses: booked_invoices, filed_invoices, merged_invoices, merged_filings, clean_vendors
-- Every invoice judged twice: as exported, and after the changes were merged.
SELECT i.*, v.vendor_name, v.gstin, v.gstin_valid, v.state, v.category, v.payment_terms_days,
    f.gst_amount AS gst_2a_amount, f.filing_status, f.filing_date AS supplier_filing_date,
    abs(i.gst_amount - f.gst_amount) AS gap,
    coalesce(gap IS NOT NULL AND i.gst_amount < 0 OR i.gst_amount > 0 AND gap * 100 <= i.gst_amount, false)
        AS gst_matched,
    CASE WHEN NOT v.gstin_valid THEN 'GSTIN Invalid'
         WHEN f.gst_amount IS NULL THEN 'Missing in GSTR-2A'
         WHEN gap > 5000 OR i.gst_amount > 0 AND gap * 20 > i.gst_amount THEN 'Amount Mismatch'
         ELSE 'Matched' END AS recon_status,
    if(recon_status = 'Matched', 0, i.gst_amount) AS itc_risk_amount
FROM (SELECT 'exported' AS run, * FROM booked_invoices
    UNION ALL BY NAME SELECT 'merged' AS run, * FROM merged_invoices) i
LEFT JOIN (SELECT 'exported' AS run, * FROM filed_invoices
    UNION ALL BY NAME SELECT 'merged' AS run, * FROM merged_filings) f
    ON f.run = i.run AND f.invoice_number = i.invoice_id
LEFT JOIN clean_vendors v USING (vendor_id)

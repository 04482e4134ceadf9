-- uses: reconciled
SELECT invoice_id, vendor_id, invoice_date, gst_amount::DOUBLE AS gst_amount, total_amount::DOUBLE AS total_amount,
    status, vendor_name, gstin, gstin_valid, gst_2a_amount::DOUBLE AS gst_2a_amount, filing_status,
    supplier_filing_date, recon_status, itc_risk_amount::DOUBLE AS itc_risk_amount
FROM reconciled

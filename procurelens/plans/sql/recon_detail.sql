-- uses: gst_reconciliation
SELECT
    row_number() OVER (ORDER BY itc_risk_amount DESC NULLS LAST, invoice_date NULLS LAST, invoice_id NULLS LAST)
        AS position,
    invoice_id, vendor_name, invoice_date, gst_amount, gst_2a_amount, recon_status, itc_risk_amount
FROM gst_reconciliation

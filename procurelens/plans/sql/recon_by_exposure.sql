-- uses: gst_reconciliation
SELECT * FROM gst_reconciliation ORDER BY itc_risk_amount DESC NULLS LAST, invoice_date NULLS LAST, invoice_id

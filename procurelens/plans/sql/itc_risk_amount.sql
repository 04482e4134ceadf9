-- uses: gst_reconciliation
SELECT invoice_id, gst_amount, recon_status, itc_risk_amount FROM gst_reconciliation

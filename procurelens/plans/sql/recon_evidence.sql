-- uses: gst_reconciliation
SELECT * EXCLUDE (recon_status, itc_risk_amount) FROM gst_reconciliation

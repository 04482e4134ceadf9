-- uses: gst_reconciliation
SELECT invoice_id, gstin_valid, gst_amount, gst_2a_amount, recon_status FROM gst_reconciliation

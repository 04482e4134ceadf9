-- uses: reconciled_by_run, gst_reconciliation
SELECT now.invoice_id, now.vendor_id, now.gst_amount::DOUBLE AS gst_amount, now.gst_2a_amount::DOUBLE AS gst_2a_amount,
    now.recon_status, now.itc_risk_amount::DOUBLE AS itc_risk_amount,
    earlier.recon_status AS previous_status, earlier.itc_risk_amount AS previous_risk_amount
FROM reconciled_by_run now
LEFT JOIN gst_reconciliation earlier ON earlier.invoice_id IS NOT DISTINCT FROM now.invoice_id
WHERE now.run = 'merged'

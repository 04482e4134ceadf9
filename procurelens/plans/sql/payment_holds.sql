-- uses: reconciled
SELECT invoice_id, vendor_id, due_date, recon_status, least(gst_amount, total_amount)::DOUBLE AS hold_amount,
    greatest(total_amount - gst_amount, 0)::DOUBLE AS pay_amount
FROM reconciled
WHERE payment_date IS NULL AND gst_amount > 0 AND total_amount > 0 AND recon_status <> 'Matched'
    AND (recon_status = 'Missing in GSTR-2A' AND invoice_date >= DATE '2025-03-01') IS NOT true

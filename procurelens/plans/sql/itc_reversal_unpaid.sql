-- uses: reconciled
SELECT invoice_id, vendor_id, invoice_date, invoice_date + 181 AS reversal_date, gst_amount::DOUBLE AS reversed_gst,
    CASE WHEN payment_date <= DATE '2025-03-31' THEN payment_date END AS reclaim_date
FROM reconciled
WHERE recon_status = 'Matched' AND gst_amount > 0 AND DATE '2025-03-31' - invoice_date > 180
    AND (payment_date IS NULL OR days_to_payment > 180)

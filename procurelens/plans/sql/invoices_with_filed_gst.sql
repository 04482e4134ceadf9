-- uses: gst_reconciliation
SELECT invoice_id, vendor_id, gst_amount, gst_2a_amount FROM gst_reconciliation

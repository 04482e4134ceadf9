-- uses: reconciled
SELECT invoice_id, vendor_id, gst_amount::DOUBLE AS gst_amount, gst_2a_amount::DOUBLE AS gst_2a_amount, gst_matched
FROM reconciled

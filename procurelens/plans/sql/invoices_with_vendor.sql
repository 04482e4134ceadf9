-- uses: recon_evidence
SELECT * EXCLUDE (gst_2a_amount, filing_status, supplier_filing_date) FROM recon_evidence

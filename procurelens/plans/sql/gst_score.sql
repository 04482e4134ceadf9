-- uses: reconciled
SELECT vendor_id, count(*) AS total_invoices, count(*) FILTER (gst_matched) AS matched_count,
    100 * matched_count / total_invoices AS gst_score
FROM reconciled
GROUP BY vendor_id

-- uses: reconciled
SELECT vendor_id, any_value(vendor_name) AS vendor_name, count(*) AS total_invoices,
    sum(gst_amount)::DOUBLE AS itc_claimed, sum(itc_risk_amount)::DOUBLE AS itc_at_risk,
    count(*) FILTER (recon_status = 'Matched') AS matched_count,
    (2000 * matched_count + total_invoices) // (2 * total_invoices) / 10 AS match_rate
FROM reconciled
GROUP BY vendor_id

-- uses: reconciled
SELECT vendor_id, claim_deadline, count(*) AS invoice_count, coalesce(sum(itc_risk_amount), 0)::DOUBLE AS itc_at_risk,
    (claim_deadline - DATE '2025-03-31')::INTEGER AS days_left,
    CASE WHEN days_left < 0 THEN 'Lapsed' WHEN days_left <= 90 THEN 'Urgent' WHEN days_left > 90 THEN 'Open'
        ELSE 'Undated' END AS urgency
FROM (
    SELECT *, make_date(year(invoice_date) + (month(invoice_date) >= 4)::INTEGER, 11, 30) AS claim_deadline
    FROM reconciled
    WHERE recon_status != 'Matched'
)
GROUP BY vendor_id, claim_deadline

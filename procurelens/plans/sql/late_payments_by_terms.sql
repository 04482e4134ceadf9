-- uses: reconciled
SELECT vendor_id, terms_days, count(*) AS paid_count, count(*) FILTER (days_to_payment > 30) AS late_flat_count,
    count(*) FILTER (days_to_payment > terms_days) AS late_by_terms_count,
    avg(days_to_payment::BIGINT - terms_days) FILTER (days_to_payment > terms_days) AS avg_days_over_terms
FROM (SELECT *, coalesce(payment_terms_days, 30) AS terms_days FROM reconciled)
WHERE days_to_payment IS NOT NULL
GROUP BY vendor_id, terms_days

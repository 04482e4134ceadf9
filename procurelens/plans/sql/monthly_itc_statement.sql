-- uses: reconciled
SELECT tax_month, count(*) AS invoice_count, coalesce(sum(gst_amount), 0)::DOUBLE AS itc_claimed,
    coalesce(sum(gst_amount) FILTER (recon_status = 'Matched'), 0)::DOUBLE AS itc_safe,
    coalesce(sum(itc_risk_amount) FILTER (recon_status = 'GSTIN Invalid'), 0)::DOUBLE AS risk_invalid_gstin,
    coalesce(sum(itc_risk_amount) FILTER (recon_status = 'Missing in GSTR-2A'), 0)::DOUBLE AS risk_missing,
    coalesce(sum(itc_risk_amount) FILTER (recon_status = 'Amount Mismatch'), 0)::DOUBLE AS risk_mismatch,
    CASE WHEN tax_month IS NOT NULL THEN sum(coalesce(sum(itc_risk_amount), 0))
        OVER (PARTITION BY year(tax_month - INTERVAL 3 MONTH) ORDER BY tax_month)::DOUBLE END AS risk_year_to_date
FROM (SELECT *, date_trunc('month', invoice_date)::DATE AS tax_month FROM reconciled)
GROUP BY tax_month

-- uses: reconciled
SELECT count(*) FILTER (recon_status = 'Matched') AS matched_count,
    count(*) FILTER (recon_status = 'Amount Mismatch') AS mismatch_count,
    count(*) FILTER (recon_status = 'Missing in GSTR-2A') AS missing_count,
    coalesce(sum(itc_risk_amount), 0)::DOUBLE AS itc_at_risk
FROM reconciled

-- uses: reconciled
SELECT ['state_category', 'state', 'category', 'total'][grouping(state, category) + 1] AS grain, state, category,
    count(*) AS invoice_count, count(*) FILTER (recon_status = 'Matched') AS matched_count,
    coalesce(sum(total_amount), 0)::DOUBLE AS spend, coalesce(sum(gst_amount), 0)::DOUBLE AS itc_claimed,
    coalesce(sum(itc_risk_amount), 0)::DOUBLE AS itc_at_risk
FROM reconciled
GROUP BY CUBE (state, category)

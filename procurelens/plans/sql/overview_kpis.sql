-- uses: vendor_scorecard, reconciled, clean_deliveries
SELECT total_vendors, round(COLUMNS(* EXCLUDE total_vendors)::DECIMAL(28, 9), 1)::DOUBLE
FROM (
    SELECT count(*) AS total_vendors, avg(composite_score) AS avg_score,
        (SELECT 100 * avg((recon_status = 'Matched')::INTEGER) FROM reconciled) AS gst_match_rate_pct,
        (SELECT coalesce(sum(total_amount), 0) / 1e7 FROM reconciled) AS total_spend_crore,
        (SELECT 100 * avg(on_time::INTEGER) FROM clean_deliveries) AS on_time_pct
    FROM vendor_scorecard
)

-- uses: risk_flags, vendor_scorecard, vendor_spend, itc_summary
SELECT f.*, composite_score, tier, spend, itc_at_risk
FROM (
    SELECT vendor_id, vendor_name, min(severity) AS top_severity, count(*) AS flag_count,
        string_agg(flag || ': ' || detail, '; ' ORDER BY severity, flag) AS message
    FROM risk_flags
    WHERE vendor_id IS NOT NULL AND flag <> 'Spend concentration risk'
    GROUP BY vendor_id, vendor_name
) f
LEFT JOIN vendor_scorecard USING (vendor_id)
LEFT JOIN vendor_spend USING (vendor_id)
LEFT JOIN itc_summary USING (vendor_id)

-- uses: scorecard_by_run, reconciled_by_run, clean_vendors
SELECT run, vendor_id, vendor_name, 'Low composite score' AS flag, 'High' AS severity,
    printf('Score: %.1f', composite_score) AS detail
FROM scorecard_by_run WHERE composite_score < 60
UNION ALL
SELECT run, vendor_id, vendor_name, 'Poor delivery performance', 'Medium',
    printf('Delivery score: %.1f', delivery_score)
FROM scorecard_by_run WHERE delivery_score < 65
UNION ALL
SELECT run, vendor_id, vendor_name, 'Low GST compliance', 'Medium', printf('GST score: %.1f', gst_score)
FROM scorecard_by_run WHERE gst_score < 70
UNION ALL
SELECT unnest(['exported', 'merged']), vendor_id, vendor_name, 'Invalid GSTIN', 'High',
    'GSTIN ' || coalesce(gstin || ' ', '') || 'failed format check'
FROM clean_vendors WHERE NOT gstin_valid
UNION ALL
SELECT run, vendor_id, vendor_name, 'ITC at risk', 'High',
    format('₹{:,} ITC at risk', round_even(sum(itc_risk_amount), 0)::HUGEINT)
FROM reconciled_by_run GROUP BY run, vendor_id, vendor_name HAVING sum(itc_risk_amount) > 10000
UNION ALL
SELECT run, string_agg(vendor_id, ', ' ORDER BY place), 'Multiple', 'Spend concentration risk', 'Medium',
    'Top 2 vendors = ' || round((100 * sum(spend) / everything)::DECIMAL(38, 9), 1) || '% of total spend'
FROM (
    SELECT run, vendor_id, coalesce(sum(total_amount), 0) AS spend, sum(spend) OVER (PARTITION BY run) AS everything,
        row_number() OVER (PARTITION BY run ORDER BY spend DESC, vendor_id) AS place
    FROM reconciled_by_run
    WHERE vendor_id IS NOT NULL
    GROUP BY run, vendor_id
)
WHERE place <= 2
GROUP BY run, everything
HAVING sign(everything) * (100 * sum(spend) - 35 * everything) > 0

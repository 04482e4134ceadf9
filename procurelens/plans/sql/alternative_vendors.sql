-- uses: vendor_scorecard, vendor_spend, clean_vendors
SELECT weak.vendor_id, weak.category, weak.state, weak.composite_score, coalesce(spend, 0) AS spend,
    CASE WHEN other.rank IS NOT NULL THEN (row_number() OVER best_first)::INTEGER END AS choice,
    other.vendor_id AS alternative_id, other.composite_score AS alternative_score
FROM vendor_scorecard weak
LEFT JOIN vendor_spend USING (vendor_id)
LEFT JOIN (
    SELECT * FROM vendor_scorecard
    WHERE composite_score >= 75 AND vendor_id IN (SELECT vendor_id FROM clean_vendors WHERE gstin_valid)
) other ON other.category = weak.category AND other.state = weak.state
WHERE weak.tier = 'Poor'
WINDOW best_first AS (PARTITION BY weak.vendor_id ORDER BY other.rank)
QUALIFY row_number() OVER best_first <= 3

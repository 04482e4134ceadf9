-- uses: vendor_scorecard
SELECT setting, rank, vendor_name AS Vendor, category AS Category, state AS State, composite_score AS Score,
    payment_score AS Payment, delivery_score AS Delivery, quality_score AS Quality, gst_score AS GST, tier AS Tier
FROM (
    SELECT 1 AS setting, * FROM vendor_scorecard
    UNION ALL SELECT 2, * FROM vendor_scorecard WHERE category = 'Packaging' AND composite_score >= 60
    UNION ALL SELECT 3, * FROM vendor_scorecard WHERE tier = 'Good' AND composite_score >= 80
)

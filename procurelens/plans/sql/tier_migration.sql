-- uses: quarterly_scorecard
SELECT now.quarter_start, coalesce(earlier.tier, 'Inactive') AS from_tier, now.tier AS to_tier,
    count(*) AS vendor_count,
    count(*) / sum(count(*)) OVER (PARTITION BY now.quarter_start, from_tier) AS share
FROM quarterly_scorecard now
LEFT JOIN quarterly_scorecard earlier
    ON earlier.vendor_id = now.vendor_id AND earlier.quarter_start + INTERVAL 3 MONTH = now.quarter_start
GROUP BY 1, 2, 3

-- uses: vendor_scorecard
SELECT position, tier, count(rank) AS vendor_count
FROM (VALUES (1, 'Excellent'), (2, 'Good'), (3, 'Average'), (4, 'Poor')) tiers (position, tier)
LEFT JOIN vendor_scorecard USING (tier)
GROUP BY position, tier

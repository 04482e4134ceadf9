-- uses: vendor_scorecard
SELECT vendor_id, composite_score, tier FROM vendor_scorecard

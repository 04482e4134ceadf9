-- uses: vendor_scorecard
SELECT rank, vendor_id, composite_score FROM vendor_scorecard

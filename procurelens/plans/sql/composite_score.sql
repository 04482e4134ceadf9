-- uses: vendor_scorecard
SELECT vendor_id, COLUMNS('_score$') FROM vendor_scorecard

-- uses: vendor_scorecard
SELECT * EXCLUDE (category, state) FROM vendor_scorecard WHERE rank <= 10

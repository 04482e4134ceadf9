-- uses: scorecard_by_run, vendor_scorecard
SELECT now.* EXCLUDE (run, rank, vendor_name, category, state), now.rank,
    earlier.composite_score AS previous_score, earlier.tier AS previous_tier, earlier.rank AS previous_rank
FROM scorecard_by_run now
JOIN vendor_scorecard earlier ON earlier.vendor_id IS NOT DISTINCT FROM now.vendor_id
WHERE now.run = 'merged'

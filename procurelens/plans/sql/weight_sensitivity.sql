-- uses: vendor_scorecard
SELECT scenario, vendor_id, composite::DOUBLE AS composite_score,
    ['Poor', 'Average', 'Good', 'Excellent'][len(list_filter([0, 60, 75, 90], lambda low: composite >= low))] AS tier,
    row_number() OVER (PARTITION BY scenario ORDER BY composite DESC, vendor_id NULLS LAST) AS rank,
    standard_rank - rank AS rank_change
FROM (
    SELECT scenario, vendor_id, rank AS standard_rank,
        round((list_dot_product(percents, dimensions) / 100)::DECIMAL(18, 9), 1) AS composite
    FROM (
        SELECT *, [payment_score, delivery_score, quality_score, gst_score] AS dimensions,
            unnest(['standard', 'equal', 'operations', 'compliance']) AS scenario,
            unnest([[25, 30, 25, 20], [25, 25, 25, 25], [10, 40, 40, 10], [20, 20, 20, 40]]) AS percents
        FROM vendor_scorecard
    )
)

-- uses: vendor_dimensions, reconciled_by_run
SELECT run, row_number() OVER (PARTITION BY run ORDER BY composite DESC, vendor_id NULLS LAST) AS rank,
    vendor_id, vendor_name, category, state, COLUMNS('_score$')::DOUBLE, composite::DOUBLE AS composite_score,
    ['Poor', 'Average', 'Good', 'Excellent'][len(list_filter([0, 60, 75, 90], lambda low: composite >= low))] AS tier
FROM (
    SELECT *,
        round(0.25 * payment_score + 0.30 * delivery_score + 0.25 * quality_score + 0.20 * gst_score, 1) AS composite
    FROM (
        SELECT run, vendor_id, vendor_name, category, state,
            round(if(COLUMNS('_score$') IS NULL, 50, COLUMNS('_score$'))::DECIMAL(18, 9), 1)
        FROM (
            SELECT 'exported' AS run, * FROM vendor_dimensions
            UNION ALL
            SELECT 'merged', v.* REPLACE (m.payment AS payment_score, m.gst AS gst_score)
            FROM vendor_dimensions v
            LEFT JOIN (
                SELECT vendor_id, 100 * avg(gst_matched::INTEGER) AS gst,
                    100 - 60 * coalesce(avg(is_late_payment::INTEGER) FILTER (status = 'Paid'), 0)
                        - 40 * avg(is_overdue::INTEGER) AS payment
                FROM reconciled_by_run
                WHERE run = 'merged'
                GROUP BY vendor_id
            ) m USING (vendor_id)
        )
    )
)

-- uses: reconciled, clean_deliveries, clean_vendors
WITH billed AS (
    SELECT vendor_id, date_trunc('quarter', invoice_date)::DATE AS quarter_start,
        100 - 60 * coalesce(avg(is_late_payment::INTEGER) FILTER (status = 'Paid'), 0)
            - 40 * avg(is_overdue::INTEGER) AS payment,
        100 * avg(gst_matched::INTEGER) AS gst
    FROM reconciled
    WHERE invoice_date IS NOT NULL
    GROUP BY ALL
), delivered AS (
    SELECT vendor_id, date_trunc('quarter', promised_date)::DATE AS quarter_start,
        least(100, greatest(0, 60 * avg(on_time::INTEGER) + 0.4 * coalesce(avg(fill_rate_pct), 100))) AS delivery,
        least(100, greatest(0, 14 * coalesce(avg(quality_score), 3) + 30 - 3 * coalesce(avg(defect_rate_pct), 0)))
            AS quality
    FROM clean_deliveries
    WHERE promised_date IS NOT NULL
    GROUP BY ALL
), scored AS (
    SELECT vendor_id, quarter_start,
        round(coalesce(payment, 50)::DECIMAL(18, 9), 1) AS payment_score,
        round(coalesce(delivery, 50)::DECIMAL(18, 9), 1) AS delivery_score,
        round(coalesce(quality, 50)::DECIMAL(18, 9), 1) AS quality_score,
        round(coalesce(gst, 50)::DECIMAL(18, 9), 1) AS gst_score,
        round(0.25 * payment_score + 0.30 * delivery_score + 0.25 * quality_score + 0.20 * gst_score, 1) AS composite
    FROM billed FULL JOIN delivered USING (vendor_id, quarter_start)
    WHERE vendor_id IN (SELECT vendor_id FROM clean_vendors)
)
SELECT vendor_id, quarter_start, COLUMNS('_score$')::DOUBLE, composite::DOUBLE AS composite_score,
    ['Poor', 'Average', 'Good', 'Excellent'][len(list_filter([0, 60, 75, 90], lambda low: composite >= low))] AS tier,
    row_number() OVER (PARTITION BY quarter_start ORDER BY composite DESC, vendor_id) AS quarter_rank,
    (composite - earlier)::DOUBLE AS score_change
FROM scored
LEFT JOIN (
    SELECT vendor_id, (quarter_start + INTERVAL 3 MONTH)::DATE AS quarter_start, composite AS earlier FROM scored
) USING (vendor_id, quarter_start)

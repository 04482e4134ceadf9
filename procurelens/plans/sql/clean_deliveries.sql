-- uses: typed_rows
SELECT delivery_id, vendor_id, po_number, promised_date, actual_date, quantity_ordered, quantity_delivered,
    quality_score, defect_rate_pct,
    (actual_date - promised_date)::INTEGER AS delivery_delay_days,
    coalesce(actual_date <= promised_date, false) AS on_time,
    CASE WHEN isfinite(hundredths) THEN round_even(hundredths, 0) / 100 END AS fill_rate_pct
FROM (SELECT *, quantity_delivered / nullif(quantity_ordered, 0) * 100 * 100 AS hundredths FROM typed_rows)
WHERE feed = 'deliveries'

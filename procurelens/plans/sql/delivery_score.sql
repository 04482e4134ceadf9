-- uses: clean_deliveries
SELECT vendor_id, avg(on_time::INTEGER) AS on_time_rate, coalesce(avg(fill_rate_pct), 100) AS avg_fill_rate,
    least(100, greatest(0, 60 * on_time_rate + 0.4 * avg_fill_rate)) AS delivery_score
FROM clean_deliveries
GROUP BY vendor_id

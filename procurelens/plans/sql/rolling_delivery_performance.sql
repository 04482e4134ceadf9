-- uses: clean_deliveries
SELECT d.vendor_id, d.promised_date, count(*) AS delivery_count, avg(w.on_time::INTEGER) AS on_time_rate,
    coalesce(avg(w.fill_rate_pct), 100) AS avg_fill_rate,
    least(100, greatest(0, 60 * on_time_rate + 0.4 * avg_fill_rate)) AS delivery_score
FROM (SELECT DISTINCT vendor_id, promised_date FROM clean_deliveries) d
JOIN clean_deliveries w ON w.vendor_id = d.vendor_id AND d.promised_date - w.promised_date BETWEEN 0 AND 89
GROUP BY 1, 2

-- uses: clean_deliveries
SELECT vendor_id, coalesce(avg(quality_score), 3) AS avg_quality, coalesce(avg(defect_rate_pct), 0) AS avg_defect,
    least(100, greatest(0, 14 * avg_quality + 30 - 3 * avg_defect)) AS quality_score
FROM clean_deliveries
GROUP BY vendor_id

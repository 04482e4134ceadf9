-- uses: clean_vendors, payment_score, delivery_score, quality_score, gst_score
SELECT vendor_id, vendor_name, category, state, p.payment_score, d.delivery_score, q.quality_score, g.gst_score
FROM clean_vendors
LEFT JOIN payment_score p USING (vendor_id)
LEFT JOIN delivery_score d USING (vendor_id)
LEFT JOIN quality_score q USING (vendor_id)
LEFT JOIN gst_score g USING (vendor_id)

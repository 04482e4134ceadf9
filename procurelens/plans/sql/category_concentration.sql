-- uses: spend_by_vendor, clean_vendors
SELECT category, count(*) AS vendor_count, sum(amount)::DOUBLE AS spend, arg_min(vendor_id, place) AS top_vendor_id,
    sum(share) FILTER (place <= 2) AS top_two_share_pct, sum(share * share) AS hhi,
    100 * sum(amount) FILTER (place <= 2) > 35 * sum(amount) AS is_concentrated
FROM (
    SELECT *, 100 * amount / sum(amount) OVER (PARTITION BY category) AS share,
        row_number() OVER (PARTITION BY category ORDER BY amount DESC, vendor_id) AS place
    FROM spend_by_vendor LEFT JOIN clean_vendors USING (vendor_id)
    WHERE amount > 0
)
GROUP BY category

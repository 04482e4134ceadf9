-- uses: spend_by_vendor, vendor_scorecard
SELECT vendor_id, amount::DOUBLE AS spend, spend_rank, 100 * so_far / everything AS cumulative_share_pct,
    CASE WHEN 100 * (so_far - amount) < 80 * everything THEN 'A'
         WHEN 100 * (so_far - amount) < 95 * everything THEN 'B'
         ELSE 'C' END AS spend_class,
    tier
FROM (
    SELECT *, row_number() OVER largest AS spend_rank, sum(amount) OVER largest AS so_far,
        sum(amount) OVER () AS everything
    FROM spend_by_vendor
    WHERE amount > 0
    WINDOW largest AS (ORDER BY amount DESC, vendor_id)
)
LEFT JOIN vendor_scorecard USING (vendor_id)

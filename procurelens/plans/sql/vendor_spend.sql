-- uses: spend_by_vendor
SELECT vendor_id, amount::DOUBLE AS spend, (sum(amount) OVER ())::DOUBLE AS total_spend,
    100 * spend / nullif(total_spend, 0) AS share_pct
FROM spend_by_vendor

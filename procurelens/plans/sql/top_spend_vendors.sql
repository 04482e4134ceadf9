-- uses: spend_by_vendor
SELECT position, vendor_id, amount::DOUBLE AS spend,
    100 * sum(amount) OVER () / nullif(everything, 0) AS concentration_pct,
    sign(everything) * (100 * sum(amount) OVER () - 35 * everything) > 0 AS is_concentrated
FROM (
    SELECT *, (row_number() OVER (ORDER BY amount DESC, vendor_id))::INTEGER AS position,
        sum(amount) OVER () AS everything
    FROM spend_by_vendor
)
WHERE position <= 2

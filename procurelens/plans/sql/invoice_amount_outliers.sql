-- uses: booked_invoices
SELECT invoice_id, vendor_id, amount::DOUBLE AS total_amount, middle::DOUBLE AS median_amount,
    spread::DOUBLE AS median_deviation
FROM (
    SELECT *, median(abs(amount - middle)) OVER (PARTITION BY vendor_id) AS spread
    FROM (
        SELECT invoice_id, vendor_id, total_amount::DECIMAL(24, 4) AS amount,
            median(amount) OVER (PARTITION BY vendor_id) AS middle
        FROM booked_invoices
        WHERE vendor_id IS NOT NULL AND total_amount > 0
        QUALIFY count(*) OVER (PARTITION BY vendor_id) >= 10
    )
)
WHERE spread > 0 AND abs(amount - middle) > 10 * spread

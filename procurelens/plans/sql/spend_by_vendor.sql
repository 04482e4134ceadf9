-- uses: booked_invoices
SELECT vendor_id, coalesce(sum(total_amount), 0) AS amount
FROM booked_invoices
WHERE vendor_id IS NOT NULL
GROUP BY vendor_id

-- uses: booked_invoices, clean_deliveries
SELECT vendor_id, po_number, coalesce(invoices, 0) AS invoice_count, coalesce(billed, 0)::DOUBLE AS billed_amount,
    coalesce(receipts, 0) AS delivery_count, coalesce(ordered, 0) AS quantity_ordered,
    coalesce(delivered, 0) AS quantity_delivered,
    CASE WHEN invoices IS NULL THEN 'Not billed'
         WHEN receipts IS NULL THEN 'No receipt'
         WHEN arrived IS NULL THEN 'Undelivered'
         WHEN quantity_ordered - quantity_delivered > 0.000001 THEN 'Short'
         ELSE 'Complete' END AS match_status
FROM (SELECT vendor_id, po_number, count(*) AS invoices, sum(total_amount) AS billed FROM booked_invoices GROUP BY ALL)
FULL JOIN (
    SELECT vendor_id, po_number, count(*) AS receipts, sum(quantity_ordered) AS ordered,
        sum(quantity_delivered) AS delivered, max(actual_date) AS arrived
    FROM clean_deliveries
    GROUP BY ALL
) USING (vendor_id, po_number)
WHERE vendor_id IS NOT NULL AND po_number IS NOT NULL

-- uses: clean_vendors, booked_invoices, clean_deliveries
SELECT vendor_id, count(*) FILTER (is_invoice) AS invoice_count, count(*) FILTER (NOT is_invoice) AS delivery_count,
    coalesce(sum(total_amount), 0)::DOUBLE AS spend,
    (SELECT min(v.vendor_id) FROM clean_vendors v
     WHERE translate(trim(v.vendor_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
         = translate(trim(u.vendor_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    ) AS likely_vendor_id
FROM (
    SELECT vendor_id, true AS is_invoice, total_amount FROM booked_invoices
    UNION ALL
    SELECT vendor_id, false, NULL FROM clean_deliveries
) u
ANTI JOIN clean_vendors USING (vendor_id)
GROUP BY vendor_id

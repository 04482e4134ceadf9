-- uses: booked_invoices
SELECT vendor_id,
    coalesce(avg(is_late_payment::INTEGER) FILTER (status = 'Paid'), 0) AS late_rate,
    avg(is_overdue::INTEGER) AS overdue_rate
FROM booked_invoices
GROUP BY vendor_id

-- uses: booked_invoices
SELECT vendor_id, count(*) AS open_count, sum(amount)::DOUBLE AS open_amount,
    sum(if(age < 0, amount, 0))::DOUBLE AS not_due,
    sum(if(age BETWEEN 0 AND 30, amount, 0))::DOUBLE AS overdue_0_30,
    sum(if(age BETWEEN 31 AND 60, amount, 0))::DOUBLE AS overdue_31_60,
    sum(if(age BETWEEN 61 AND 90, amount, 0))::DOUBLE AS overdue_61_90,
    sum(if(age > 90, amount, 0))::DOUBLE AS overdue_over_90,
    sum(if(age IS NULL, amount, 0))::DOUBLE AS no_due_date
FROM (SELECT *, DATE '2025-03-31' - due_date AS age, coalesce(total_amount, 0) AS amount FROM booked_invoices)
WHERE payment_date IS NULL
GROUP BY vendor_id

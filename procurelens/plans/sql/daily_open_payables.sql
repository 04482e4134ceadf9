-- uses: booked_invoices
SELECT balance_date, count(line_no) AS open_count, coalesce(sum(total_amount), 0)::DOUBLE AS open_amount,
    count(*) FILTER (due_date <= balance_date) AS overdue_count,
    coalesce(sum(total_amount) FILTER (due_date <= balance_date), 0)::DOUBLE AS overdue_amount
FROM (SELECT DATE '2023-04-01' + range::INTEGER AS balance_date FROM range(731))
LEFT JOIN booked_invoices ON invoice_date <= balance_date AND coalesce(payment_date, DATE '9999-12-31') > balance_date
GROUP BY balance_date

-- uses: payment_rates
SELECT *, least(100, greatest(0, 100 - 60 * late_rate - 40 * overdue_rate)) AS payment_score FROM payment_rates

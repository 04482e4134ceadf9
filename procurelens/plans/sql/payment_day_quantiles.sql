-- uses: reconciled
SELECT category, len(days) AS paid_count, days[(50 * len(days) + 99) // 100] AS p50_days,
    days[(90 * len(days) + 99) // 100] AS p90_days, days[(99 * len(days) + 99) // 100] AS p99_days
FROM (
    SELECT category, list_sort(list(days_to_payment)) AS days
    FROM reconciled
    WHERE days_to_payment IS NOT NULL
    GROUP BY category
)

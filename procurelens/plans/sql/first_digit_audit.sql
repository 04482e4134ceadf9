-- uses: reconciled
SELECT category, digit, len(list_filter(digits, lambda seen: seen = digit)) AS invoice_count,
    invoice_count / nullif(counted, 0) AS share, log10(digit + 1) - log10(digit) AS expected_share,
    (invoice_count - counted * expected_share) / sqrt(nullif(counted, 0) * expected_share * (1 - expected_share))
        AS z_score,
    counted < 100 AS is_small_sample, len(digits) - counted AS without_digit
FROM (
    SELECT category, list(first_digit) AS digits, count(first_digit) AS counted,
        unnest(range(1, 10))::INTEGER AS digit
    FROM (SELECT *, try_cast(regexp_extract(total_amount::VARCHAR, '[1-9]') AS INTEGER) AS first_digit FROM reconciled)
    GROUP BY category
)

-- uses: vendor_scorecard
SELECT row_number() OVER (ORDER BY avg_score DESC, category) AS position, *
FROM (
    SELECT category, sum(round(composite_score * 10)) / (10 * count(*)) AS avg_score
    FROM vendor_scorecard
    WHERE category IS NOT NULL
    GROUP BY category
)

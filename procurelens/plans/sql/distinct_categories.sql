-- uses: clean_vendors
SELECT row_number() OVER (ORDER BY category) AS position, category
FROM clean_vendors
WHERE category IS NOT NULL
GROUP BY category

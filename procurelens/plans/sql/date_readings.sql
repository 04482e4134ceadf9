-- uses: raw_cells
SELECT feed, column_name, raw_value,
    CASE WHEN regexp_full_match(raw_value, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND NOT contains(raw_value, '0000-')
         THEN try_cast(raw_value AS DATE) END AS value,
    count(*) AS row_count
FROM raw_cells
WHERE ends_with(column_name, '_date')
GROUP BY feed, column_name, raw_value

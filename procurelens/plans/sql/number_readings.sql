-- uses: raw_cells
SELECT feed, column_name, raw_value,
    CASE WHEN NOT regexp_full_match(raw_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN NULL
         WHEN abs(try_cast(raw_value AS DOUBLE)) >= 1e15 THEN NULL
         WHEN ends_with(column_name, '_amount') THEN try_cast(raw_value AS DECIMAL(18, 2))::DOUBLE
         ELSE try_cast(raw_value AS DOUBLE) END AS value,
    count(*) AS row_count
FROM raw_cells
WHERE regexp_matches(column_name, '_amount$|^quantity_|_rate|_score$')
GROUP BY feed, column_name, raw_value

-- uses: raw_cells, missing_markers, required_columns
SELECT feed, column_name, count(is_missing) AS row_count,
    count(*) FILTER (is_missing) AS missing_count,
    count(*) FILTER (NOT is_missing AND NOT is_readable) AS unreadable_count,
    count(DISTINCT raw_value) FILTER (NOT is_missing) AS distinct_count
FROM (
    SELECT *,
        raw_value IS NULL OR raw_value IN (FROM missing_markers) AS is_missing,
        CASE WHEN ends_with(column_name, '_date')
             THEN regexp_full_match(raw_value, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                  AND coalesce(year(try_cast(raw_value AS DATE)) > 0, false)
             WHEN regexp_matches(column_name, '_amount$|^quantity_|_rate|_days$|_score$')
             THEN regexp_full_match(raw_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                  AND coalesce(abs(try_cast(raw_value AS DOUBLE)) < 1e15, false)
             ELSE true END AS is_readable
    FROM raw_cells
)
RIGHT JOIN required_columns USING (feed, column_name)
GROUP BY feed, column_name

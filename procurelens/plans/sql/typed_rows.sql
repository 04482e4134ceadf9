-- uses: missing_markers, exported_rows
-- The rows of all exports with their values read. Columns are told apart by the endings of their names.
WITH with_markers AS (
    SELECT * RENAME (effective_date AS effective), (SELECT list(marker) FROM missing_markers) AS markers
    FROM exported_rows
), texts_and_dates AS (
    SELECT feed, line_no, change_no, changed_at, is_deleted, effective AS effective_date,
        CASE WHEN NOT list_contains(markers, COLUMNS('(_id|_name|_number|gstin|status|category|state|city|email)$'))
             THEN COLUMNS('(_id|_name|_number|gstin|status|category|state|city|email)$') END,
        CASE WHEN regexp_full_match(COLUMNS('_date$'), ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                  AND NOT contains(COLUMNS('_date$'), '0000-')
             THEN try_cast(COLUMNS('_date$') AS DATE) END,
        regexp_extract(
            COLUMNS('_amount$|^quantity_|_rate|_days$|_score$'),
            '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1)
    FROM with_markers
)
SELECT
    COLUMNS(lambda name: NOT regexp_matches(name, '_amount$|^quantity_|_rate|_days$|_score$')),
    CASE WHEN abs(try_cast(COLUMNS('_amount$') AS DOUBLE)) < 1e15
         THEN try_cast(COLUMNS('_amount$') AS DECIMAL(24, 2)) END,
    CASE WHEN abs(try_cast(COLUMNS('^quantity_|_rate|_days$|_score$') AS DOUBLE)) < 1e15
         THEN try_cast(COLUMNS('^quantity_|_rate|_days$|_score$') AS DOUBLE) END,
    upper(regexp_replace(gstin, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS tidy_gstin,
    upper(regexp_replace(supplier_gstin, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS tidy_supplier
FROM texts_and_dates

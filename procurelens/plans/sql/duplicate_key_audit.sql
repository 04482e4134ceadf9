-- uses: exported_rows, missing_markers
SELECT feed,
    CASE feed WHEN 'vendors' THEN vendor_id WHEN 'invoices' THEN invoice_id ELSE invoice_number END AS key_value,
    sum(copies)::BIGINT AS row_count, count(*) AS version_count,
    min(first_line) AS kept_line_no, max(last_line) AS last_line_no
FROM (
    SELECT
        CASE WHEN NOT list_contains(markers, COLUMNS(* EXCLUDE (line_no, markers)))
             THEN COLUMNS(* EXCLUDE (line_no, markers)) END,
        count(*) AS copies, min(line_no) AS first_line, max(line_no) AS last_line
    FROM (
        SELECT * EXCLUDE (change_no, changed_at, is_deleted, effective_date),
            (SELECT list(marker) FROM missing_markers) AS markers
        FROM exported_rows
        WHERE line_no IS NOT NULL
    )
    GROUP BY ALL
)
GROUP BY ALL
HAVING sum(copies) > 1

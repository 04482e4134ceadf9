-- uses: typed_rows, missing_markers
SELECT line_no, problem[1] AS column_name, problem[2] AS reason, problem[3] AS raw_value
FROM (
    SELECT line_no, unnest([
        if(t.invoice_id IS NULL, ['invoice_id', 'missing_id', r.invoice_id], NULL),
        if(t.invoice_id IS NOT NULL AND line_no > first_line, ['invoice_id', 'repeated_id', r.invoice_id], NULL),
        if(t.invoice_date IS NULL, ['invoice_date', 'unreadable_date', r.invoice_date], NULL),
        if(t.due_date IS NULL, ['due_date', 'unreadable_date', r.due_date], NULL),
        if(t.payment_date IS NULL, ['payment_date', 'unreadable_date', r.payment_date], NULL),
        if(t.invoice_amount IS NULL, ['invoice_amount', 'unreadable_number', r.invoice_amount], NULL),
        if(t.taxable_amount IS NULL, ['taxable_amount', 'unreadable_number', r.taxable_amount], NULL),
        if(t.gst_rate IS NULL, ['gst_rate', 'unreadable_number', r.gst_rate], NULL),
        if(t.gst_amount IS NULL, ['gst_amount', 'unreadable_number', r.gst_amount], NULL),
        if(t.total_amount IS NULL, ['total_amount', 'unreadable_number', r.total_amount], NULL)
    ]) AS problem
    FROM (SELECT *, min(line_no) OVER (PARTITION BY invoice_id) AS first_line FROM typed_rows WHERE feed = 'invoices') t
    JOIN raw_invoices r USING (line_no)
)
WHERE problem[1] = 'invoice_id' OR problem[3] NOT IN (FROM missing_markers)

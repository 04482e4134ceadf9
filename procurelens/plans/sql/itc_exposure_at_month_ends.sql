-- uses: reconciled
SELECT month_end, count(invoice_date) AS invoice_count, count(*) FILTER (status_then = 'Matched') AS matched_count,
    count(invoice_date) FILTER (status_then = 'Missing in GSTR-2A') AS missing_count,
    coalesce(sum(gst_amount) FILTER (status_then <> 'Matched'), 0)::DOUBLE AS itc_at_risk
FROM (
    SELECT *,
        if(recon_status = 'GSTIN Invalid' OR supplier_filing_date <= month_end, recon_status, 'Missing in GSTR-2A')
        AS status_then
    FROM (SELECT last_day(DATE '2023-04-01' + to_months(range::INTEGER)) AS month_end FROM range(24))
    LEFT JOIN reconciled ON invoice_date <= month_end
)
GROUP BY month_end

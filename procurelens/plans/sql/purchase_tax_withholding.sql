-- uses: booked_invoices, clean_vendors
SELECT tax_account, lone_vendor AS vendor_id, year_start, sum(taxable_amount)::DOUBLE AS purchases,
    min(invoice_date) FILTER (so_far > 5000000) AS passed_on,
    round((sum(taxable_amount) - 5000000)::DECIMAL(30, 2) * if(tax_account IS NULL, 0.05, 0.001), 2)::DOUBLE
        AS tax_to_withhold
FROM (
    SELECT *,
        sum(taxable_amount) OVER (PARTITION BY tax_account, lone_vendor, year_start ORDER BY invoice_date) AS so_far
    FROM (
        SELECT invoice_date, taxable_amount, if(gstin_valid, gstin[3:12], NULL) AS tax_account,
            if(gstin_valid, NULL, vendor_id) AS lone_vendor,
            make_date(year(invoice_date) - (month(invoice_date) < 4)::INTEGER, 4, 1) AS year_start
        FROM booked_invoices LEFT JOIN clean_vendors USING (vendor_id)
        WHERE vendor_id IS NOT NULL AND invoice_date IS NOT NULL
    )
)
GROUP BY tax_account, lone_vendor, year_start
HAVING sum(taxable_amount) > 5000000
